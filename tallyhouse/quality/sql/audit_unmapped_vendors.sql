SELECT
    vendor_name_standardized AS vendor_fallback_name,
    count(*) AS transaction_count,
    round(sum(revenue), 2)::DOUBLE AS unmapped_revenue,
    round(
        (100 * sum(revenue) / nullif(sum(sum(revenue)) OVER (), 0))::DECIMAL(30, 10), 2
    )::DOUBLE AS pct_of_unmapped_pool,
    max(vendor_name) AS sample_raw_name
FROM fact
WHERE vendor_mapping_match IS NULL
GROUP BY vendor_name_standardized
ORDER BY unmapped_revenue DESC NULLS LAST, vendor_fallback_name NULLS LAST
LIMIT 20
