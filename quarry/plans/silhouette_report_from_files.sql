WITH files AS (
  SELECT source_file, string_agg(text || chr(10), '' ORDER BY line_no, line_id) AS body FROM point_lines GROUP BY 1
), file_lines AS (
  SELECT source_file, source_file || ':' || i AS line_id, parts[i] AS text
  FROM (SELECT source_file, parts, unnest(range(1, len(parts))) AS i
        FROM (SELECT source_file, regexp_split_to_array(body, '\r\n|\r|\n') AS parts FROM files))
), lines AS (
  SELECT *,
         CASE WHEN text = '' THEN ['']
              WHEN regexp_replace(text, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(text, ',+$', ''), ',') END AS f
  FROM file_lines
), parsed AS (
  SELECT *,
         CASE WHEN len(f) >= 2 THEN list_transform(f[1:len(f) - 1], lambda x:
              CASE WHEN regexp_full_match(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                                          '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                        AND isfinite(TRY_CAST(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE))
                   THEN TRY_CAST(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) END AS features,
         CASE WHEN len(f) >= 2 AND regexp_full_match(f[len(f)], '[+-]?[0-9]+') THEN TRY_CAST(f[len(f)] AS INTEGER) END AS cluster_id
  FROM lines
), good AS (
  SELECT * FROM parsed
  WHERE features IS NOT NULL AND cluster_id IS NOT NULL AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL))
), dims AS (
  SELECT source_file, arg_max(d, (n, -d)) AS file_dim
  FROM (SELECT source_file, len(features) AS d, count(*) AS n FROM good GROUP BY 1, 2) GROUP BY 1
), points AS (
  SELECT g.line_id AS point_id, g.source_file, g.features, g.cluster_id
  FROM good g JOIN dims USING (source_file) WHERE len(g.features) = dims.file_dim
)
, sizes AS (SELECT source_file, cluster_id, count(*) AS n FROM points GROUP BY 1, 2),
sampled AS (
  SELECT p.* FROM points p JOIN sizes s USING (source_file, cluster_id)
  WHERE ('0x' || substr(md5('42:' || p.point_id), 1, 8))::UBIGINT / 4294967296.0 < 100.0 / s.n
), est AS (
  SELECT p.source_file, p.point_id, p.cluster_id, c.cluster_id AS other_cluster_id,
         coalesce(sum(list_sum(list_transform(list_zip(p.features, q.features), lambda z: (z[1] - z[2]) * (z[1] - z[2])))), 0)
           / least(100, c.n) AS d
  FROM points p JOIN sizes c ON c.source_file = p.source_file
  LEFT JOIN sampled q ON q.source_file = c.source_file AND q.cluster_id = c.cluster_id
  GROUP BY p.source_file, p.point_id, p.cluster_id, c.cluster_id, c.n
), est_sil AS (
  SELECT source_file, point_id,
         CASE WHEN b IS NULL THEN 1.0 WHEN greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END AS s
  FROM (SELECT source_file, point_id,
               max(CASE WHEN other_cluster_id = cluster_id THEN d END) AS a,
               min(CASE WHEN other_cluster_id <> cluster_id THEN d END) AS b
        FROM est GROUP BY 1, 2)
), sdist AS (
  SELECT p.source_file, p.point_id, p.cluster_id, q.cluster_id AS other_cluster_id,
         avg(list_sum(list_transform(list_zip(p.features, q.features), lambda z: (z[1] - z[2]) * (z[1] - z[2])))) AS d
  FROM sampled p JOIN sampled q ON p.source_file = q.source_file GROUP BY 1, 2, 3, 4
), ssil AS (
  SELECT source_file, point_id,
         CASE WHEN b IS NULL THEN 1.0 WHEN greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END AS s
  FROM (SELECT source_file, point_id,
               max(CASE WHEN other_cluster_id = cluster_id THEN d END) AS a,
               min(CASE WHEN other_cluster_id <> cluster_id THEN d END) AS b
        FROM sdist GROUP BY 1, 2)
), counts AS (
  SELECT source_file, count(*) AS n_points, count(DISTINCT cluster_id) AS n_clusters FROM points GROUP BY 1
)
SELECT f.source_file, f.n_points, f.n_clusters,
       (SELECT count(*) FROM sampled x WHERE x.source_file = f.source_file) AS sample_size,
       (SELECT avg(s) FROM est_sil x WHERE x.source_file = f.source_file) AS approx_silh_full,
       (SELECT avg(s) FROM ssil x WHERE x.source_file = f.source_file) AS exact_silh_sample
FROM counts f
