WITH basket_items AS (
    SELECT DISTINCT s.customer_id, s.order_date, s.product_id
    FROM restaurant_sales s JOIN menu m ON m.product_id = s.product_id
    WHERE s.customer_id IS NOT NULL AND s.order_date IS NOT NULL
), singles AS (
    SELECT product_id, count(*) AS baskets FROM basket_items GROUP BY product_id
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
    FROM basket_items a JOIN basket_items b
      ON a.customer_id = b.customer_id AND a.order_date = b.order_date AND a.product_id < b.product_id
    GROUP BY 1, 2
)
SELECT p.product_a, p.product_b, ma.product_name AS name_a, mb.product_name AS name_b, p.baskets,
       sa.baskets AS baskets_a, sb.baskets AS baskets_b,
       p.baskets * (SELECT count(*) FROM (SELECT DISTINCT customer_id, order_date FROM basket_items))
           / (sa.baskets * sb.baskets) AS lift
FROM pairs p
JOIN singles sa ON sa.product_id = p.product_a
JOIN singles sb ON sb.product_id = p.product_b
JOIN menu ma ON ma.product_id = p.product_a
JOIN menu mb ON mb.product_id = p.product_b
