WITH bought AS (
    SELECT DISTINCT s.customer_id, s.order_date, s.product_id
    FROM restaurant_sales s JOIN menu m ON m.product_id = s.product_id
    WHERE s.customer_id IS NOT NULL AND s.order_date IS NOT NULL
), buyers AS (
    SELECT product_id, count(DISTINCT customer_id) AS customers FROM bought GROUP BY product_id
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(DISTINCT a.customer_id) AS customers
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.order_date < b.order_date
    GROUP BY 1, 2
)
SELECT p.product_a, p.product_b, ma.product_name AS name_a, mb.product_name AS name_b, p.customers,
       ba.customers AS customers_a, bb.customers AS customers_b,
       p.customers / ba.customers AS followed_share,
       p.customers / ba.customers * (SELECT count(DISTINCT customer_id) FROM bought) / bb.customers AS lift
FROM pairs p
JOIN buyers ba ON ba.product_id = p.product_a
JOIN buyers bb ON bb.product_id = p.product_b
JOIN menu ma ON ma.product_id = p.product_a
JOIN menu mb ON mb.product_id = p.product_b
