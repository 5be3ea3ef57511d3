WITH points AS (
  SELECT pickup_id AS point_id, lat, lon, cluster_id, base_code, picked_at
  FROM pickups WHERE lat IS NOT NULL AND lon IS NOT NULL AND cluster_id IS NOT NULL
),
dist AS (
  SELECT p.point_id, p.cluster_id, q.cluster_id AS other_cluster_id,
         avg((p.lat - q.lat) * (p.lat - q.lat) + (p.lon - q.lon) * (p.lon - q.lon)) AS mean_sqdist
  FROM points p, points q GROUP BY 1, 2, 3
), ab AS (
  SELECT point_id, cluster_id,
         max(CASE WHEN other_cluster_id = cluster_id THEN mean_sqdist END) AS a,
         min(CASE WHEN other_cluster_id <> cluster_id THEN mean_sqdist END) AS b
  FROM dist GROUP BY 1, 2
), sil AS (
  SELECT *, CASE WHEN b IS NULL THEN 1.0 WHEN greatest(a, b) = 0 THEN 0.0
                 ELSE (b - a) / greatest(a, b) END AS silhouette
  FROM ab
)
SELECT point_id, cluster_id, other_cluster_id, mean_sqdist FROM dist
