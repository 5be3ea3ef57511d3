WITH users AS (
  SELECT user_id, count(*) AS n_ratings, count(DISTINCT product_id) AS n_products,
         avg(rating) AS mean_rating
  FROM product_ratings
  WHERE user_id IS NOT NULL AND rating IS NOT NULL AND isfinite(rating)
  GROUP BY user_id
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, user_id) AS INTEGER) AS rank, *
  FROM users
)
SELECT rank, user_id, n_ratings, n_products, mean_rating FROM ranked WHERE rank <= 10
