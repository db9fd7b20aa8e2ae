-- DuckDB statement of the same result, over the input tables as views named after them.
SELECT order_id, count(*) AS copies FROM shop_orders GROUP BY order_id HAVING count(*) >= 2
