-- DuckDB statement of the same result, over the input tables as views named after them.
SELECT DISTINCT order_item_id, order_item_order_id, order_item_product_id
FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.order_item_product_id)
