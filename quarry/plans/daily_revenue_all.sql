-- DuckDB statement of the same result, over the input tables as views named after them.
SELECT o.order_date, CAST(sum(i.order_item_subtotal) AS DOUBLE) AS total_rev
FROM shop_orders o JOIN order_items i ON i.order_item_order_id = o.order_id
GROUP BY o.order_date
ORDER BY o.order_date NULLS FIRST
