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
, feed AS (
  SELECT product_id, user_id, rating FROM parsed WHERE line_id NOT IN (SELECT line_id FROM bad)
), rows AS (
  SELECT product_id, user_id, rating, 'before' AS kind FROM product_ratings WHERE user_id IS NOT NULL AND isfinite(rating)
  UNION ALL SELECT product_id, user_id, rating, 'after' FROM product_ratings WHERE user_id IS NOT NULL AND isfinite(rating)
  UNION ALL SELECT product_id, user_id, rating, 'after' FROM feed
), means AS (
  SELECT kind, user_id, avg(rating) AS mean_rating FROM rows GROUP BY ALL
), ranked AS (
  SELECT kind, product_id, round(max(rating - mean_rating), 6) + 0.0 AS score,
         row_number() OVER (PARTITION BY kind ORDER BY round(max(rating - mean_rating), 6) + 0.0 DESC, product_id) AS rank
  FROM rows JOIN means USING (kind, user_id) GROUP BY kind, product_id
)
SELECT a.product_id, b.rank AS rank_before, b.score AS score_before, a.rank AS rank_after, a.score AS score_after
FROM (SELECT * FROM ranked WHERE kind = 'after') a LEFT JOIN (SELECT * FROM ranked WHERE kind = 'before') b USING (product_id)
WHERE a.rank <= 10 OR b.rank <= 10
