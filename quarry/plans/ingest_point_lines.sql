WITH lines AS (
  SELECT *,
         CASE WHEN text = '' THEN ['']
              WHEN regexp_replace(text, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(text, ',+$', ''), ',') END AS f
  FROM point_lines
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
SELECT point_id, source_file, features, cluster_id FROM points
