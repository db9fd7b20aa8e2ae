-- DuckDB statement of the same result, over the input tables as views named after them.
SELECT DISTINCT order_item_id, order_item_subtotal,
       CAST(order_item_quantity * order_item_price AS DECIMAL(38, 2)) AS expected,
       CAST(order_item_subtotal - order_item_quantity * order_item_price AS DECIMAL(38, 2)) AS difference
FROM order_items
WHERE order_item_subtotal IS NULL OR order_item_subtotal <> order_item_quantity * order_item_price
