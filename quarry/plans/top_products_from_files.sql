WITH files AS (
  SELECT source_file, string_agg(text || chr(10), '' ORDER BY line_no, line_id) AS body FROM rating_lines GROUP BY 1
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
), recs AS (
  SELECT line_id, source_file, i // 4 AS record_no, f[i + 1] AS product_id, f[i + 2] AS user_id,
         regexp_replace(f[i + 3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS raw
  FROM (SELECT line_id, source_file, f, unnest(range(0, len(f), 4)) AS i FROM lines)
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
, records AS (
  SELECT source_file, product_id, user_id, rating FROM parsed WHERE line_id NOT IN (SELECT line_id FROM bad)
), means AS (
  SELECT source_file, user_id, avg(rating) AS mean_rating FROM records GROUP BY source_file, user_id
), scores AS (
  SELECT r.source_file, r.product_id, round(max(r.rating - m.mean_rating), 6) + 0.0 AS max_norm_rating
  FROM records r JOIN means m ON r.source_file = m.source_file AND r.user_id = m.user_id
  GROUP BY r.source_file, r.product_id
), ranked AS (
  SELECT CAST(row_number() OVER (PARTITION BY source_file ORDER BY max_norm_rating DESC, product_id) AS INTEGER) AS rank,
         source_file, product_id, max_norm_rating
  FROM scores
)
SELECT source_file, rank, product_id, max_norm_rating FROM ranked WHERE rank <= 10
