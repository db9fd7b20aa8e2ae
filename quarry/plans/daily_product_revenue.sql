-- DuckDB statement of the same result, over the input tables as views named after them.
SELECT o.order_date, p.product_name, CAST(round(sum(i.order_item_subtotal), 2) AS DOUBLE) AS daily_rev
FROM shop_orders o
JOIN order_items i ON i.order_item_order_id = o.order_id
JOIN products p ON p.product_id = i.order_item_product_id
WHERE o.order_status IN ('COMPLETE', 'CLOSED')
GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 3 DESC, 2
