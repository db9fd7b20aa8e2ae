-- DuckDB statement of the same result, over the input tables as views named after them.
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE order_status IN ('COMPLETE', 'CLOSED')),
i AS (SELECT DISTINCT * FROM order_items),
r AS (
  SELECT o.order_date, i.order_item_product_id AS product_id, sum(i.order_item_subtotal) AS rev
  FROM o JOIN i ON i.order_item_order_id = o.order_id
  WHERE o.order_date IS NOT NULL
  GROUP BY 1, 2
  HAVING sum(i.order_item_subtotal) IS NOT NULL
)
SELECT order_date, product_id, CAST(rev AS DOUBLE) AS revenue, CAST(rnk AS INTEGER) AS rnk
FROM (SELECT *, rank() OVER (PARTITION BY order_date ORDER BY rev DESC) AS rnk FROM r)
WHERE rnk <= 5
