SELECT
    sales_month,
    vendor_name_standardized,
    count(DISTINCT store_id) AS buying_stores,
    count(DISTINCT store_id) FILTER (sales_month = first_month) AS new_stores,
    active_stores,
    buying_stores / active_stores AS penetration
FROM (
    SELECT
        sales_month, vendor_name_standardized, store_id,
        min(sales_month) OVER (PARTITION BY vendor_name_standardized, store_id) AS first_month,
        count(DISTINCT store_id) OVER (PARTITION BY sales_month) AS active_stores
    FROM fact
    WHERE sales_month IS NOT NULL AND store_id IS NOT NULL AND revenue > 0
)
WHERE vendor_name_standardized IS NOT NULL
GROUP BY sales_month, vendor_name_standardized, active_stores
