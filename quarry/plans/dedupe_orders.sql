-- DuckDB statement of the same result, over the input tables as views named after them.
SELECT DISTINCT order_id, order_date, order_customer_id, order_status FROM shop_orders
