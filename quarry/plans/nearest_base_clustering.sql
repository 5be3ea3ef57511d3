WITH points AS (
  SELECT p.pickup_id, p.lat, p.lon, p.cluster_id::VARCHAR AS given,
         arg_min(b.base_code, ((p.lat - b.lat) * (p.lat - b.lat) + (p.lon - b.lon) * (p.lon - b.lon), b.base_code)) AS area
  FROM pickups p CROSS JOIN pickup_bases b
  WHERE p.lat IS NOT NULL AND p.lon IS NOT NULL AND p.cluster_id IS NOT NULL GROUP BY ALL
), labelled AS (
  SELECT 'given' AS kind, pickup_id, lat, lon, given AS label FROM points
  UNION ALL SELECT 'area', pickup_id, lat, lon, area FROM points
), means AS (
  SELECT p.kind, p.pickup_id, p.label, q.label AS other,
         avg((p.lat - q.lat) * (p.lat - q.lat) + (p.lon - q.lon) * (p.lon - q.lon)) AS d
  FROM labelled p JOIN labelled q USING (kind) GROUP BY ALL
), pairs AS (
  SELECT kind, pickup_id, label, max(CASE WHEN other = label THEN d END) AS a, min(CASE WHEN other <> label THEN d END) AS b
  FROM means GROUP BY ALL
), scores AS (
  SELECT kind, avg(CASE WHEN b IS NULL THEN 1.0 WHEN greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END) AS s FROM pairs GROUP BY 1
)
SELECT count(*) AS n_points, count(DISTINCT given) AS n_clusters, count(DISTINCT area) AS n_areas,
       (SELECT s FROM scores WHERE kind = 'given') AS given_silhouette, (SELECT s FROM scores WHERE kind = 'area') AS area_silhouette,
       (SELECT avg(((p.given = q.given) = (p.area = q.area))::INT) FROM points p JOIN points q ON p.pickup_id <> q.pickup_id) AS rand_index
FROM points
