WITH customers AS (
    SELECT s.customer_id, max(s.order_date) AS last_order_date, count(DISTINCT s.order_date) AS visit_days,
           CAST(coalesce(sum(m.price), 0) AS BIGINT) AS total_spent
    FROM restaurant_sales s LEFT JOIN menu m ON m.product_id = s.product_id
    WHERE s.customer_id IS NOT NULL
    GROUP BY s.customer_id
    HAVING max(s.order_date) IS NOT NULL
)
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY visit_days) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM customers
