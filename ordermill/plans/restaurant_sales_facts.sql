WITH visits AS (
    SELECT customer_id, order_date,
           row_number() OVER w AS visit_no,
           lag(order_date) OVER w AS previous_visit
    FROM (SELECT DISTINCT customer_id, order_date FROM restaurant_sales
          WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)
    WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)
)
SELECT s.customer_id, s.order_date, s.product_id, m.product_name, m.price,
       EXISTS (SELECT 1 FROM loyalty_members l WHERE l.customer_id = s.customer_id AND l.join_date <= s.order_date) AS is_member,
       v.visit_no, v.previous_visit
FROM restaurant_sales s
LEFT JOIN menu m ON m.product_id = s.product_id
LEFT JOIN visits v ON v.customer_id = s.customer_id AND v.order_date = s.order_date
