-- DuckDB statement of the same result, over the input tables as views named after them.
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items),
placed AS (SELECT order_customer_id AS customer_id, count(DISTINCT order_id) AS orders FROM o GROUP BY 1),
spent AS (
  SELECT o.order_customer_id AS customer_id, sum(i.order_item_subtotal) AS rev
  FROM o JOIN i ON i.order_item_order_id = o.order_id
  WHERE o.order_status IN ('COMPLETE', 'CLOSED')
  GROUP BY 1
)
SELECT c.customer_id, coalesce(p.orders, 0) AS orders, CAST(coalesce(s.rev, 0) AS DOUBLE) AS revenue
FROM customers c LEFT JOIN placed p ON p.customer_id = c.customer_id LEFT JOIN spent s ON s.customer_id = c.customer_id
