WITH points AS (
  SELECT pickup_id AS point_id, lat, lon, cluster_id, base_code, picked_at
  FROM pickups WHERE lat IS NOT NULL AND lon IS NOT NULL AND cluster_id IS NOT NULL
)
SELECT cluster_id, count(*) AS n_points, avg(lat) AS centroid_lat, avg(lon) AS centroid_lon,
  sum((lat - c_lat) * (lat - c_lat) + (lon - c_lon) * (lon - c_lon)) AS sse
FROM (SELECT *, avg(lat) OVER (PARTITION BY cluster_id) AS c_lat, avg(lon) OVER (PARTITION BY cluster_id) AS c_lon FROM points)
GROUP BY cluster_id
