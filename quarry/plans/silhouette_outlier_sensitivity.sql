WITH points AS (
  SELECT pickup_id, lat, lon, cluster_id FROM pickups
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND cluster_id IS NOT NULL
), centers AS (
  SELECT cluster_id, avg(lat) AS lat, avg(lon) AS lon FROM points GROUP BY 1
), far AS (
  SELECT p.*, min(sqrt((p.lat - c.lat) ** 2 + (p.lon - c.lon) ** 2)) AS distance
  FROM points p CROSS JOIN centers c GROUP BY ALL
), subsets AS (
  SELECT cutoff, f.* FROM far f CROSS JOIN (VALUES (0.1), (1.0), (1e9)) AS v(cutoff) WHERE NOT distance > cutoff
), means AS (
  SELECT p.cutoff, p.pickup_id, p.cluster_id, q.cluster_id AS other,
         avg((p.lat - q.lat) * (p.lat - q.lat) + (p.lon - q.lon) * (p.lon - q.lon)) AS d
  FROM subsets p JOIN subsets q USING (cutoff) GROUP BY ALL
), pairs AS (
  SELECT cutoff, pickup_id, cluster_id, max(CASE WHEN other = cluster_id THEN d END) AS a, min(CASE WHEN other <> cluster_id THEN d END) AS b
  FROM means GROUP BY ALL
), scores AS (
  SELECT cutoff, cluster_id, avg(CASE WHEN b IS NULL THEN 1.0 WHEN greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END) AS s
  FROM pairs GROUP BY ALL
)
SELECT v.cutoff, f.cluster_id, count(*) AS n_points, count_if(f.distance > v.cutoff) AS n_outliers,
       (SELECT s FROM scores x WHERE x.cutoff = 1e9 AND x.cluster_id = f.cluster_id) AS mean_silhouette,
       (SELECT s FROM scores x WHERE x.cutoff = v.cutoff AND x.cluster_id = f.cluster_id) AS mean_silhouette_kept
FROM far f CROSS JOIN (VALUES (0.1::DOUBLE), (1.0::DOUBLE)) AS v(cutoff) GROUP BY v.cutoff, f.cluster_id
