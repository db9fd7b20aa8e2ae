WITH dated AS (
  SELECT DISTINCT order_customer_id AS customer_id, TRY_CAST(left(order_date, 10) AS DATE) AS day
  FROM shop_orders
  WHERE TRY_CAST(left(order_date, 10) AS DATE) IS NOT NULL
),
calendar AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM dated)
SELECT c.day, count(DISTINCT customer_id) FILTER (d.day > c.day - 7) AS active_7,
       count(DISTINCT customer_id) FILTER (d.day > c.day - 30) AS active_30, count(DISTINCT customer_id) AS active_90
FROM calendar c JOIN dated d ON d.day <= c.day AND d.day > c.day - 90
GROUP BY c.day
