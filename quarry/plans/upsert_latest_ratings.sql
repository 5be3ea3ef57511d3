SELECT user_id, product_id,
       arg_max(rating, (rated_at, received_at, rating)) AS rating,
       max(rated_at) AS rated_at,
       arg_max(received_at, (rated_at, received_at)) AS received_at
FROM product_ratings
WHERE user_id IS NOT NULL AND rating IS NOT NULL AND isfinite(rating)
GROUP BY user_id, product_id
