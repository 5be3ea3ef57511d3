WITH centers AS (
  SELECT cluster_id, avg(lat) AS lat, avg(lon) AS lon FROM pickups
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND cluster_id IS NOT NULL GROUP BY 1
), distances AS (
  SELECT p.pickup_id, c.cluster_id, (p.lat - c.lat) * (p.lat - c.lat) + (p.lon - c.lon) * (p.lon - c.lon) AS sqdist
  FROM pickups p CROSS JOIN centers c
  WHERE p.lat IS NOT NULL AND p.lon IS NOT NULL AND p.cluster_id IS NULL
)
SELECT pickup_id, cluster_id, sqdist FROM distances
QUALIFY row_number() OVER (PARTITION BY pickup_id ORDER BY sqdist, cluster_id) = 1
