SELECT
    month_start,
    expected_rows,
    checked_at,
    coalesce(found, 0) AS loaded_rows,
    loaded_rows - expected_rows AS difference,
    CASE sign(difference) WHEN 0 THEN 'OK' WHEN -1 THEN 'SHORT' WHEN 1 THEN 'OVER' ELSE 'UNCHECKED' END AS status
FROM (
    SELECT month_start, sum(expected_rows)::BIGINT AS expected_rows, max(checked_at) AS checked_at
    FROM latest_checks
    GROUP BY month_start
)
FULL JOIN (
    SELECT sales_month AS month_start, count(*) AS found FROM lines WHERE sales_month IS NOT NULL GROUP BY sales_month
) USING (month_start)
