WITH folded AS (
  SELECT customer_id, lower(regexp_replace(customer_lname, '^\s+|\s+$', '', 'g')) AS lname FROM customers
),
names AS (SELECT lname, count(*) AS n FROM folded WHERE lname <> '' GROUP BY lname),
suggestions AS (
  SELECT a.lname, a.n AS lname_count, b.lname AS suggestion, b.n AS suggestion_count
  FROM names a JOIN names b ON b.n > a.n AND damerau_levenshtein(a.lname, b.lname) = 1
  QUALIFY row_number() OVER (PARTITION BY a.lname ORDER BY b.n DESC, b.lname) = 1
)
SELECT customer_id, lname, lname_count, suggestion, suggestion_count FROM folded JOIN suggestions USING (lname)
