-- DuckDB statement of the same result, over the input tables as views named after them.
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE order_status IN ('COMPLETE', 'CLOSED')),
i AS (SELECT DISTINCT * FROM order_items)
SELECT c.customer_state, CAST(sum(i.order_item_subtotal) AS DOUBLE) AS revenue, count(DISTINCT c.customer_id) AS customers
FROM o JOIN i ON i.order_item_order_id = o.order_id
JOIN customers c ON c.customer_id = o.order_customer_id
GROUP BY 1
