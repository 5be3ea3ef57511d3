SELECT product_id, user_id, rating, rated_at, received_at, count(*) AS n_copies
FROM product_ratings
GROUP BY ALL
