WITH purchases AS (
    SELECT DISTINCT store_id, transaction_date, sales_month
    FROM lines
    WHERE transaction_date IS NOT NULL AND store_id IS NOT NULL
), anchors AS (
    SELECT last_day(unnest(generate_series(min(sales_month), max(sales_month), INTERVAL 1 MONTH))) AS anchor_date
    FROM purchases
), statuses AS (
    SELECT
        store_id,
        anchor_date,
        anchor_date - max(transaction_date) AS days,
        CASE
            WHEN days <= 30 THEN 'ACTIVE'
            WHEN days <= 60 THEN 'AT_RISK_30_60'
            WHEN days <= 90 THEN 'AT_RISK_60_90'
            ELSE 'CHURNED_90_PLUS'
        END AS to_status
    FROM purchases
    JOIN anchors ON transaction_date <= anchor_date
    GROUP BY store_id, anchor_date
)
SELECT anchor_date, from_status, to_status, count(*) AS store_count
FROM (SELECT *, lag(to_status, 1, 'NEW') OVER (PARTITION BY store_id ORDER BY anchor_date) AS from_status FROM statuses)
GROUP BY anchor_date, from_status, to_status
