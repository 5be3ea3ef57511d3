WITH points AS (
  SELECT pickup_id AS point_id, lat, lon, cluster_id, base_code, picked_at
  FROM pickups WHERE lat IS NOT NULL AND lon IS NOT NULL AND cluster_id IS NOT NULL
),
sizes AS (SELECT cluster_id, count(*) AS cluster_size FROM points GROUP BY cluster_id)
SELECT cluster_id, cluster_size FROM sizes
