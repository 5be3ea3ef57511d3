WITH lines AS (
  SELECT *,
         CASE WHEN text = '' THEN ['']
              WHEN regexp_replace(text, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(text, ',+$', ''), ',') END AS f
  FROM rating_lines
), recs AS (
  SELECT line_id, i // 4 AS record_no, f[i + 1] AS product_id, f[i + 2] AS user_id,
         regexp_replace(f[i + 3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS raw
  FROM (SELECT line_id, f, unnest(range(0, len(f), 4)) AS i FROM lines)
), parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(raw, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(TRY_CAST(raw AS DOUBLE))
              THEN TRY_CAST(raw AS DOUBLE) END AS rating
  FROM recs
), bad AS (
  SELECT line_id FROM lines WHERE len(f) % 4 IN (1, 2)
  UNION SELECT line_id FROM parsed WHERE rating IS NULL
)
SELECT line_id, CAST(record_no AS INTEGER) AS record_no, product_id, user_id, rating
FROM parsed WHERE line_id NOT IN (SELECT line_id FROM bad)
