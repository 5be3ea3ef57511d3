SELECT CAST(rated_at AS DATE) AS day, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
FROM product_ratings
WHERE user_id IS NOT NULL AND rating IS NOT NULL AND isfinite(rating)
GROUP BY 1
