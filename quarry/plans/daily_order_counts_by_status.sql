-- DuckDB statement of the same result, over the input tables as views named after them.
SELECT order_date, order_status, count(DISTINCT order_id) AS orders
FROM shop_orders GROUP BY 1, 2
