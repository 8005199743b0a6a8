SELECT
    lookback_days,
    count(*) AS dated_rows,
    count(*) FILTER (lateness > lookback_days) AS missed_rows,
    1 - missed_rows / dated_rows AS coverage
FROM (SELECT *, unnest([0, 10, 20, 30, 60, 90, 180, 365]) AS lookback_days FROM arrivals)
WHERE transaction_date IS NOT NULL
GROUP BY lookback_days
