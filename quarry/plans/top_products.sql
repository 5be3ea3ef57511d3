WITH counted AS (
  SELECT * FROM product_ratings
  WHERE user_id IS NOT NULL AND rating IS NOT NULL AND isfinite(rating)
), means AS (
  SELECT user_id, avg(rating) AS mean_rating FROM counted GROUP BY user_id
), scores AS (
  SELECT c.product_id, round(max(c.rating - m.mean_rating), 6) + 0.0 AS max_norm_rating
  FROM counted c JOIN means m ON c.user_id = m.user_id
  GROUP BY c.product_id
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY max_norm_rating DESC, product_id) AS INTEGER) AS rank,
         product_id, max_norm_rating
  FROM scores
)
SELECT rank, product_id, max_norm_rating FROM ranked WHERE rank <= 10
