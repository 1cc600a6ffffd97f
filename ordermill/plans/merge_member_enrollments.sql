-- merge_member_enrollments: reference statement of what the report returns (DuckDB dialect).
SELECT customer_id, min(join_date) AS join_date
FROM loyalty_members
WHERE customer_id IS NOT NULL
GROUP BY customer_id
