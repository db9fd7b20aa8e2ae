-- DuckDB statement of the same result, over the input tables as views named after them.
SELECT substr(first_date, 1, 7) AS month, count(*) AS new_customers
FROM (
  SELECT order_customer_id, min(order_date) AS first_date
  FROM shop_orders
  WHERE order_date IS NOT NULL
  GROUP BY order_customer_id
)
GROUP BY 1
