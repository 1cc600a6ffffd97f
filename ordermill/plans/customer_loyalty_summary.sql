-- customer_loyalty_summary: reference statement of what the report returns (DuckDB dialect).
WITH ids AS (
    SELECT customer_id FROM restaurant_sales WHERE customer_id IS NOT NULL
    UNION
    SELECT customer_id FROM loyalty_members WHERE customer_id IS NOT NULL
), activity AS (
    SELECT s.customer_id,
           count(*) AS items,
           count(DISTINCT s.order_date) AS visit_days,
           min(s.order_date) AS first_order_date,
           max(s.order_date) AS last_order_date,
           CAST(sum(m.price) AS BIGINT) AS total_spent,
           CAST(sum(CASE WHEN s.product_id = 1 THEN m.price * 20 ELSE m.price * 10 END) AS BIGINT) AS points
    FROM restaurant_sales s LEFT JOIN menu m ON s.product_id = m.product_id
    WHERE s.customer_id IS NOT NULL
    GROUP BY s.customer_id
), fav AS (
    SELECT customer_id, product_name FROM (
        SELECT customer_id, product_name,
               row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, product_name ASC NULLS LAST) AS rn
        FROM (
            SELECT s.customer_id, m.product_name, count(*) AS n
            FROM restaurant_sales s JOIN menu m ON s.product_id = m.product_id
            WHERE s.customer_id IS NOT NULL
            GROUP BY s.customer_id, m.product_name
        )
    ) WHERE rn = 1
)
SELECT i.customer_id,
       mb.customer_id IS NOT NULL AS is_member,
       mb.join_date,
       coalesce(a.items, 0) AS items,
       coalesce(a.visit_days, 0) AS visit_days,
       a.first_order_date,
       a.last_order_date,
       a.total_spent,
       a.points,
       f.product_name AS favourite_product
FROM ids i
LEFT JOIN activity a ON i.customer_id = a.customer_id
LEFT JOIN fav f ON i.customer_id = f.customer_id
LEFT JOIN loyalty_members mb ON i.customer_id = mb.customer_id
