WITH counted AS (
  SELECT * FROM product_ratings
  WHERE user_id IS NOT NULL AND rating IS NOT NULL AND isfinite(rating)
), means AS (
  SELECT user_id, avg(rating) AS mean_rating FROM counted GROUP BY user_id
), bests AS (
  SELECT product_id, c.user_id, round(max(c.rating - m.mean_rating), 6) + 0.0 AS best
  FROM counted c JOIN means m ON c.user_id = m.user_id
  GROUP BY ALL
), scores AS (
  SELECT product_id, max(best) AS score, count(*) AS n_users, list_sort(list(best), 'DESC')[2] AS score_without
  FROM bests GROUP BY product_id
), top AS (
  SELECT CAST(row_number() OVER (ORDER BY score DESC, product_id) AS INTEGER) AS rank, * FROM scores
  QUALIFY rank <= 10
)
SELECT rank, product_id, score AS max_norm_rating, n_users, score_without,
       CASE WHEN score_without IS NOT NULL THEN 1 + (
         SELECT count(*) FROM scores s
         WHERE s.product_id <> top.product_id
           AND (s.score > top.score_without OR (s.score = top.score_without AND s.product_id < top.product_id))
       ) END AS rank_without
FROM top
