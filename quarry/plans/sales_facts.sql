SELECT DISTINCT order_item_id, order_id, TRY_CAST(left(order_date, 10) AS DATE) AS order_day, order_status,
       order_customer_id AS customer_id, product_id, product_category_id AS category_id,
       category_department_id AS department_id, order_item_quantity AS quantity, order_item_subtotal AS revenue
FROM order_items
JOIN shop_orders ON order_id = order_item_order_id
JOIN products ON product_id = order_item_product_id
LEFT JOIN categories ON category_id = product_category_id
WHERE TRY_CAST(left(order_date, 10) AS DATE) IS NOT NULL
