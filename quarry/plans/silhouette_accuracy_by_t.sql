WITH points AS (
  SELECT pickup_id AS point_id, lat, lon, cluster_id
  FROM pickups WHERE lat IS NOT NULL AND lon IS NOT NULL AND cluster_id IS NOT NULL
),
sizes AS (SELECT cluster_id, count(*) AS cluster_size FROM points GROUP BY cluster_id),
ts AS (SELECT * FROM (VALUES (10), (30), (100), (300), (1000), (3000)) AS ts(t)),
sampled AS (
  SELECT ts.t, p.* FROM points p JOIN sizes s USING (cluster_id) CROSS JOIN ts
  WHERE ('0x' || substr(md5('42:' || p.point_id), 1, 8))::UBIGINT / 4294967296.0 < ts.t::DOUBLE / s.cluster_size
),
est AS (
  SELECT ts.t, p.point_id, p.cluster_id, c.cluster_id AS other_cluster_id,
         coalesce(sum((p.lat - q.lat) * (p.lat - q.lat) + (p.lon - q.lon) * (p.lon - q.lon)), 0)
           / least(ts.t, c.cluster_size) AS d
  FROM points p CROSS JOIN sizes c CROSS JOIN ts
  LEFT JOIN sampled q ON q.cluster_id = c.cluster_id AND q.t = ts.t
  GROUP BY ts.t, p.point_id, p.cluster_id, c.cluster_id, c.cluster_size
),
est_sil AS (
  SELECT t, point_id,
         CASE WHEN b IS NULL THEN 1.0 WHEN greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END AS s
  FROM (SELECT t, point_id,
               max(CASE WHEN other_cluster_id = cluster_id THEN d END) AS a,
               min(CASE WHEN other_cluster_id <> cluster_id THEN d END) AS b
        FROM est GROUP BY 1, 2)
),
sdist AS (
  SELECT p.t, p.point_id, p.cluster_id, q.cluster_id AS other_cluster_id,
         avg((p.lat - q.lat) * (p.lat - q.lat) + (p.lon - q.lon) * (p.lon - q.lon)) AS d
  FROM sampled p JOIN sampled q ON p.t = q.t GROUP BY 1, 2, 3, 4
),
ssil AS (
  SELECT t, point_id,
         CASE WHEN b IS NULL THEN 1.0 WHEN greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END AS s
  FROM (SELECT t, point_id,
               max(CASE WHEN other_cluster_id = cluster_id THEN d END) AS a,
               min(CASE WHEN other_cluster_id <> cluster_id THEN d END) AS b
        FROM sdist GROUP BY 1, 2)
),
dist AS (
  SELECT p.point_id, p.cluster_id, q.cluster_id AS other_cluster_id,
         avg((p.lat - q.lat) * (p.lat - q.lat) + (p.lon - q.lon) * (p.lon - q.lon)) AS d
  FROM points p, points q GROUP BY 1, 2, 3
),
exact AS (
  SELECT avg(CASE WHEN b IS NULL THEN 1.0 WHEN greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END) AS e
  FROM (SELECT point_id,
               max(CASE WHEN other_cluster_id = cluster_id THEN d END) AS a,
               min(CASE WHEN other_cluster_id <> cluster_id THEN d END) AS b
        FROM dist GROUP BY 1)
),
per_t AS (
  SELECT ts.t,
         (SELECT count(*) FROM sampled q WHERE q.t = ts.t) AS sample_size,
         (SELECT avg(s) FROM est_sil x WHERE x.t = ts.t) AS approx_silh_full,
         (SELECT avg(s) FROM ssil y WHERE y.t = ts.t) AS exact_silh_sample
  FROM ts
)
SELECT CAST(t AS INTEGER) AS t, sample_size, approx_silh_full, exact_silh_sample, exact.e AS exact_silh_full,
       abs(approx_silh_full - exact.e) AS approx_abs_error, abs(exact_silh_sample - exact.e) AS sample_abs_error
FROM per_t CROSS JOIN exact
