-- DuckDB statement of the same result, over the input tables as views named after them.
WITH RECURSIVE k AS (
  SELECT customer_id AS id, 'e:' || customer_email AS key FROM customers WHERE customer_email IS NOT NULL
  UNION ALL
  SELECT customer_id, 'p:' || lower(trim(customer_fname)) || chr(1) || lower(trim(customer_lname)) || chr(1)
         || lower(trim(customer_street)) || chr(1) || lower(trim(customer_zipcode))
  FROM customers
  WHERE customer_fname IS NOT NULL AND customer_lname IS NOT NULL
    AND customer_street IS NOT NULL AND customer_zipcode IS NOT NULL
),
e AS (SELECT DISTINCT a.id AS a, b.id AS b FROM k a JOIN k b ON a.key = b.key),
reach(a, b) AS (SELECT a, b FROM e UNION SELECT r.a, e.b FROM reach r JOIN e ON r.b = e.a)
SELECT c.customer_id, coalesce(min(r.b), c.customer_id) AS group_id, greatest(count(DISTINCT r.b), 1) AS group_size
FROM customers c LEFT JOIN reach r ON r.a = c.customer_id
GROUP BY c.customer_id
