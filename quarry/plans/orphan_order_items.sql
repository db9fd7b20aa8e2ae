-- DuckDB statement of the same result, over the input tables as views named after them.
SELECT i.* FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_item_order_id)
