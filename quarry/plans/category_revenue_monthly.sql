-- DuckDB statement of the same result, over the input tables as views named after them.
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE order_status IN ('COMPLETE', 'CLOSED')),
i AS (SELECT DISTINCT * FROM order_items)
SELECT substr(o.order_date, 1, 7) AS month, c.category_id, c.category_name,
       CAST(sum(i.order_item_subtotal) AS DOUBLE) AS revenue
FROM o JOIN i ON i.order_item_order_id = o.order_id
JOIN products p ON p.product_id = i.order_item_product_id
JOIN categories c ON c.category_id = p.product_category_id
WHERE o.order_date IS NOT NULL
GROUP BY 1, 2, 3
