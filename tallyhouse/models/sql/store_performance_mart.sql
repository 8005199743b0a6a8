SELECT
    s.* REPLACE (total_revenue::DOUBLE AS total_revenue, total_volume_liters::DOUBLE AS total_volume_liters),
    active_days,
    total_revenue::DOUBLE / total_transactions AS avg_order_value,
    total_revenue::DOUBLE / nullif(active_days, 0) AS revenue_per_active_day,
    total_transactions / nullif(active_days, 0) AS avg_transactions_per_day,
    avg_transactions_per_day AS repeat_purchase_intensity,
    category_diversity,
    vendor_diversity,
    inactivity_days,
    ['NO_ACTIVITY', 'ACTIVE', 'AT_RISK_30_60', 'AT_RISK_60_90', 'CHURNED_90_PLUS'][coalesce(stage, 0) + 1]
        AS churn_status,
    coalesce(stage, 0) AS churn_stage
FROM store_totals s
LEFT JOIN (
    SELECT
        *,
        1 + (inactivity_days > 30)::INTEGER + (inactivity_days > 60)::INTEGER + (inactivity_days > 90)::INTEGER AS stage
    FROM (
        SELECT
            store_id,
            count(DISTINCT transaction_date) AS active_days,
            count(DISTINCT category_group) AS category_diversity,
            count(DISTINCT vendor_name_standardized) AS vendor_diversity,
            ((SELECT max(transaction_date) FROM lines) - max(transaction_date))::INTEGER AS inactivity_days
        FROM fact
        GROUP BY store_id
    )
) d ON d.store_id = s.store_id
