WITH points AS (
  SELECT pickup_id AS point_id, lat, lon, cluster_id, base_code, picked_at
  FROM pickups WHERE lat IS NOT NULL AND lon IS NOT NULL AND cluster_id IS NOT NULL
),
sizes AS (SELECT cluster_id, count(*) AS cluster_size FROM points GROUP BY cluster_id),
sampled AS (
  SELECT p.* FROM points p JOIN sizes s USING (cluster_id)
  WHERE ('0x' || substr(md5('42:' || p.point_id), 1, 8))::UBIGINT / 4294967296.0 < 100.0 / s.cluster_size
)
SELECT s.cluster_id, s.cluster_size, count(q.point_id) AS sample_size
FROM sizes s LEFT JOIN sampled q USING (cluster_id) GROUP BY 1, 2
