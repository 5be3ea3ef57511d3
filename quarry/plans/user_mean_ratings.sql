SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM product_ratings
WHERE user_id IS NOT NULL AND rating IS NOT NULL AND isfinite(rating)
GROUP BY user_id
