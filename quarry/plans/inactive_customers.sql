-- DuckDB statement of the same result, over the input tables as views named after them.
SELECT c.customer_lname, c.customer_fname
FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_customer_id = c.customer_id)
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
