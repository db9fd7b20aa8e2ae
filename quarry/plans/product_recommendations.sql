WITH bought AS (
  SELECT DISTINCT order_customer_id AS customer_id, order_item_product_id AS product
  FROM shop_orders
  JOIN order_items ON order_item_order_id = order_id
  WHERE order_status IN ('COMPLETE', 'CLOSED') AND order_item_product_id IN (SELECT product_id FROM products)
),
together AS (
  SELECT l.product, r.product AS other, count(*) AS n
  FROM bought l JOIN bought r ON l.customer_id = r.customer_id AND l.product <> r.product
  GROUP BY ALL
)
SELECT customer_id, other AS product_id, sum(n)::BIGINT AS score,
       (row_number() OVER (PARTITION BY customer_id ORDER BY sum(n) DESC, other))::INTEGER AS rnk
FROM bought JOIN together USING (product)
WHERE (customer_id, other) NOT IN (SELECT (customer_id, product) FROM bought)
GROUP BY customer_id, other
QUALIFY rnk <= 10
