-- DuckDB statement of the same result, over the input tables as views named after them.
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE order_status IN ('COMPLETE', 'CLOSED')),
i AS (SELECT DISTINCT * FROM order_items)
SELECT substr(o.order_date, 1, 7) AS month, CAST(sum(i.order_item_subtotal) AS DOUBLE) AS revenue,
       count(DISTINCT o.order_id) AS orders
FROM o JOIN i ON i.order_item_order_id = o.order_id
WHERE o.order_date IS NOT NULL
GROUP BY 1
