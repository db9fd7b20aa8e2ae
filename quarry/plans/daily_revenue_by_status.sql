-- DuckDB statement of the same result, over the input tables as views named after them.
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items)
SELECT o.order_date, o.order_status, CAST(sum(i.order_item_subtotal) AS DOUBLE) AS revenue, count(*) AS items
FROM o JOIN i ON i.order_item_order_id = o.order_id
GROUP BY 1, 2
