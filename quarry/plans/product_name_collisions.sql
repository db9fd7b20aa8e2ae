-- DuckDB statement of the same result, over the input tables as views named after them.
WITH f AS (SELECT lower(trim(product_name)) AS k, count(*) AS n FROM products GROUP BY 1)
SELECT p.product_name, count(*) AS ids, min(p.product_id) AS first_id, any_value(f.n) AS ids_folded
FROM products p JOIN f ON f.k = lower(trim(p.product_name))
GROUP BY p.product_name
HAVING count(*) >= 2
