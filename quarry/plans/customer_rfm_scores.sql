WITH counted AS (
  SELECT DISTINCT order_id, order_customer_id AS customer_id, TRY_CAST(left(order_date, 10) AS DATE) AS day
  FROM shop_orders
  WHERE order_status IN ('COMPLETE', 'CLOSED') AND TRY_CAST(left(order_date, 10) AS DATE) IS NOT NULL
),
revenue AS (
  SELECT order_item_order_id AS order_id, sum(order_item_subtotal) AS revenue
  FROM (SELECT DISTINCT order_item_id, order_item_order_id, order_item_subtotal FROM order_items)
  GROUP BY ALL
),
buyers AS (
  SELECT customer_id, (SELECT max(day) FROM counted) - max(day) AS recency_days, count(*) AS frequency, coalesce(sum(revenue), 0) AS monetary
  FROM counted LEFT JOIN revenue USING (order_id)
  GROUP BY customer_id
)
SELECT customer_id, recency_days::INTEGER AS recency_days, frequency, monetary::DOUBLE AS monetary,
       1 + (5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r,
       1 + (5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f,
       1 + (5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m
FROM buyers
