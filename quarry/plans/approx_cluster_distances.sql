WITH points AS (
  SELECT pickup_id AS point_id, lat, lon, cluster_id, base_code, picked_at
  FROM pickups WHERE lat IS NOT NULL AND lon IS NOT NULL AND cluster_id IS NOT NULL
),
sizes AS (SELECT cluster_id, count(*) AS cluster_size FROM points GROUP BY cluster_id),
sampled AS (
  SELECT p.* FROM points p JOIN sizes s USING (cluster_id)
  WHERE ('0x' || substr(md5('42:' || p.point_id), 1, 8))::UBIGINT / 4294967296.0 < 100.0 / s.cluster_size
),
est AS (
  SELECT p.point_id, p.cluster_id, c.cluster_id AS other_cluster_id,
         coalesce(sum((p.lat - q.lat) * (p.lat - q.lat) + (p.lon - q.lon) * (p.lon - q.lon)), 0)
           / least(100, c.cluster_size) AS est_sqdist
  FROM points p CROSS JOIN sizes c
  LEFT JOIN sampled q ON q.cluster_id = c.cluster_id
  GROUP BY p.point_id, p.cluster_id, c.cluster_id, c.cluster_size
), est_ab AS (
  SELECT point_id, cluster_id,
         max(CASE WHEN other_cluster_id = cluster_id THEN est_sqdist END) AS a,
         min(CASE WHEN other_cluster_id <> cluster_id THEN est_sqdist END) AS b
  FROM est GROUP BY 1, 2
), est_sil AS (
  SELECT *, CASE WHEN b IS NULL THEN 1.0 WHEN greatest(a, b) = 0 THEN 0.0
                 ELSE (b - a) / greatest(a, b) END AS silhouette
  FROM est_ab
)
SELECT point_id, cluster_id, other_cluster_id, est_sqdist FROM est
