WITH cohorts AS (
    SELECT customer_id, join_date, CAST(date_trunc('month', join_date) AS DATE) AS cohort_month
    FROM loyalty_members WHERE join_date IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_members FROM cohorts GROUP BY cohort_month
)
SELECT c.cohort_month,
       CAST(date_diff('month', c.cohort_month, s.order_date) AS INTEGER) AS months_since_join,
       any_value(z.cohort_members) AS cohort_members,
       count(DISTINCT c.customer_id) AS active_members,
       count(DISTINCT c.customer_id) / any_value(z.cohort_members) AS retention,
       CAST(sum(m.price) AS BIGINT) AS total_spent
FROM restaurant_sales s
JOIN cohorts c ON c.customer_id = s.customer_id AND s.order_date >= c.join_date
JOIN sizes z ON z.cohort_month = c.cohort_month
LEFT JOIN menu m ON m.product_id = s.product_id
GROUP BY 1, 2
