WITH counted AS (
  SELECT * FROM product_ratings
  WHERE user_id IS NOT NULL AND rating IS NOT NULL AND isfinite(rating)
), splits AS (
  SELECT user_id, count(*) AS n_ratings, quantile_disc(rated_at, 0.5) AS split_at
  FROM counted GROUP BY user_id HAVING count(*) >= 10
)
SELECT c.user_id, s.n_ratings, s.split_at,
       count(*) FILTER (WHERE c.rated_at <= s.split_at) AS n_before,
       count(*) FILTER (WHERE c.rated_at > s.split_at) AS n_after,
       avg(c.rating) FILTER (WHERE c.rated_at <= s.split_at) AS mean_before,
       avg(c.rating) FILTER (WHERE c.rated_at > s.split_at) AS mean_after,
       avg(c.rating) FILTER (WHERE c.rated_at > s.split_at) - avg(c.rating) FILTER (WHERE c.rated_at <= s.split_at) AS drift
FROM counted c JOIN splits s ON c.user_id = s.user_id
GROUP BY c.user_id, s.n_ratings, s.split_at
