-- The calendar's months from the first line's to the last one's.
SELECT CAST(month_start AS DATE) AS sales_month
FROM generate_series(DATE '2020-01-01', DATE '2030-12-01', INTERVAL 1 MONTH) months(month_start)
WHERE month_start BETWEEN (SELECT min(sales_month) FROM lines) AND (SELECT max(sales_month) FROM lines)
