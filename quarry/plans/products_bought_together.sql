WITH baskets AS (
  SELECT DISTINCT order_item_order_id AS order_id, order_item_product_id AS product
  FROM order_items
  WHERE order_item_order_id IN (SELECT order_id FROM shop_orders WHERE order_status IN ('COMPLETE', 'CLOSED'))
),
held AS (SELECT product, count(*) AS n FROM baskets GROUP BY product)
SELECT product_a, product_b, orders_both, a.n AS orders_a, b.n AS orders_b,
       orders_both::DOUBLE * (SELECT count(DISTINCT order_id) FROM baskets) / (a.n::DOUBLE * b.n) AS lift
FROM (
  SELECT l.product AS product_a, r.product AS product_b, count(*) AS orders_both
  FROM baskets l JOIN baskets r ON l.order_id = r.order_id AND l.product < r.product
  GROUP BY ALL
)
JOIN held a ON a.product = product_a
JOIN held b ON b.product = product_b
