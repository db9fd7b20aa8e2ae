WITH dated AS (
  SELECT DISTINCT order_id, order_customer_id AS customer_id, TRY_CAST(left(order_date, 10) AS DATE) AS day
  FROM shop_orders
  WHERE TRY_CAST(left(order_date, 10) AS DATE) IS NOT NULL
),
firsts AS (SELECT *, min(day) OVER (PARTITION BY customer_id) AS first FROM dated),
customers AS (
  SELECT customer_id, first, count(*) FILTER (day <= first + 30) AS n_30, count(*) FILTER (day <= first + 60) AS n_60,
         count(*) FILTER (day <= first + 90) AS n_90
  FROM firsts
  GROUP BY ALL
)
SELECT strftime(first, '%Y-%m') AS month, count(*) AS customers, avg((n_30 >= 2)::INTEGER) AS rate_30,
       avg((n_60 >= 2)::INTEGER) AS rate_60, avg((n_90 >= 2)::INTEGER) AS rate_90
FROM customers
GROUP BY month
