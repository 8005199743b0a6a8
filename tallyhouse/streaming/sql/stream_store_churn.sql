SELECT
    *,
    CASE
        WHEN inactivity_days <= 30 THEN 'ACTIVE'
        WHEN inactivity_days <= 60 THEN 'AT_RISK_30_60'
        WHEN inactivity_days <= 90 THEN 'AT_RISK_60_90'
        ELSE 'CHURNED_90_PLUS'
    END AS churn_status
FROM (
    SELECT
        store_id,
        max(transaction_date) AS last_purchase_date,
        ((SELECT max(transaction_date) FROM lines) - max(transaction_date))::INTEGER AS inactivity_days
    FROM lines
    WHERE store_id IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY store_id
)
