-- Every listed store as last seen, with the totals of its lines.
SELECT s.store_id, s.store_name, s.county, s.city, t.* EXCLUDE (store_id)
FROM (SELECT * FROM sightings QUALIFY batch_date = max(batch_date) OVER (PARTITION BY store_id)) s
LEFT JOIN (
    SELECT
        store_id,
        count(*) AS total_transactions,
        sum(revenue) AS total_revenue,
        sum(bottles_sold)::BIGINT AS total_bottles_sold,
        sum(volume_liters_sold) AS total_volume_liters,
        min(transaction_date) AS first_purchase_date,
        max(transaction_date) AS last_purchase_date
    FROM lines
    GROUP BY store_id
) t ON t.store_id = s.store_id
