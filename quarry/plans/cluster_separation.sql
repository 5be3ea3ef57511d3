WITH points AS (
  SELECT pickup_id AS point_id, lat, lon, cluster_id, base_code, picked_at
  FROM pickups WHERE lat IS NOT NULL AND lon IS NOT NULL AND cluster_id IS NOT NULL
),
pairs AS (
  SELECT p.cluster_id, q.cluster_id AS other_cluster_id,
         avg((p.lat - q.lat) * (p.lat - q.lat) + (p.lon - q.lon) * (p.lon - q.lon)) AS mean_sqdist
  FROM points p, points q GROUP BY 1, 2
)
SELECT cluster_id, other_cluster_id, mean_sqdist FROM pairs
