WITH new_lines AS (
    SELECT
        month_start AS sales_month,
        record ->> 'store' AS store_id,
        revenue,
        try_cast(
            regexp_extract(record ->> 'sale_liters', '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DECIMAL(30, 8)
        ) AS liters,
        coalesce(vendor_mapping_match, upper(trim(record ->> 'vendor_name', E' \t\n\f\r'))) AS vendor
    FROM winning_records
    LEFT JOIN vendor_lookup ON vendor_key = upper(trim(regexp_replace(record ->> 'vendor_name', '\s+', ' ', 'g'), ' '))
), vendor_months AS (
    SELECT
        sales_month,
        vendor,
        coalesce(sum(revenue), 0) AS dollars,
        dollars::DOUBLE / nullif(sum(dollars) OVER (PARTITION BY sales_month), 0) AS share
    FROM new_lines
    WHERE vendor IS NOT NULL
    GROUP BY sales_month, vendor
)
SELECT *
FROM (
    SELECT
        sales_month,
        count(*) AS line_count,
        count(DISTINCT store_id) AS active_stores,
        coalesce(sum(revenue), 0)::DOUBLE AS total_revenue,
        coalesce(sum(liters), 0)::DOUBLE AS total_volume
    FROM new_lines
    GROUP BY sales_month
)
LEFT JOIN (
    SELECT sales_month, first(vendor ORDER BY dollars DESC, vendor) AS top_vendor, sum(share * share) AS vendor_hhi
    FROM vendor_months
    GROUP BY sales_month
) USING (sales_month)
