-- DuckDB statement of the same result, over the input tables as views named after them.
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE order_status IN ('COMPLETE', 'CLOSED')),
i AS (SELECT DISTINCT * FROM order_items)
SELECT p.product_id, p.product_name, CAST(sum(i.order_item_subtotal) AS DOUBLE) AS revenue,
       CAST(sum(i.order_item_quantity) AS BIGINT) AS units
FROM o JOIN i ON i.order_item_order_id = o.order_id
JOIN products p ON p.product_id = i.order_item_product_id
GROUP BY 1, 2
