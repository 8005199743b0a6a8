SELECT
    transaction_date,
    day_revenue::DOUBLE AS revenue,
    CASE WHEN row_number() OVER by_day >= 7 THEN avg(day_revenue) OVER (by_day ROWS 6 PRECEDING) END AS moving_avg
FROM (
    SELECT transaction_date, coalesce(sum(revenue), 0) AS day_revenue
    FROM lines
    WHERE transaction_date IS NOT NULL
    GROUP BY transaction_date
)
WINDOW by_day AS (ORDER BY transaction_date)
