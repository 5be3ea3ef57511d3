WITH counted AS (
  SELECT * FROM product_ratings
  WHERE user_id IS NOT NULL AND rating IS NOT NULL AND isfinite(rating)
), means AS (
  SELECT user_id, avg(rating) AS mean_rating FROM counted GROUP BY user_id
)
SELECT c.product_id, max(c.rating - m.mean_rating) AS max_norm_rating
FROM counted c JOIN means m ON c.user_id = m.user_id
GROUP BY c.product_id
