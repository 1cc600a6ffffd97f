-- weekly_registrations: reference statement of what the report returns (DuckDB dialect).
SELECT 'Week' || coalesce(lpad(CAST(CAST(floor((dayofyear(registration_date) - 1) / 7) + 1 AS INTEGER) AS VARCHAR), 2, '0'), '') AS registration_week,
       count(*) AS runners_registered
FROM runners GROUP BY 1 ORDER BY 1
