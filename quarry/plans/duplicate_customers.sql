-- DuckDB statement of the same result, over the input tables as views named after them.
SELECT lower(trim(customer_fname)) AS fname, lower(trim(customer_lname)) AS lname,
       lower(trim(customer_email)) AS email, count(DISTINCT customer_id) AS ids, min(customer_id) AS first_id
FROM customers
WHERE customer_email IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(DISTINCT customer_id) >= 2
