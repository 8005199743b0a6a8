SELECT
    coalesce(sum(revenue), 0)::DOUBLE AS total_revenue,
    coalesce(sum(volume_liters_sold), 0)::DOUBLE AS total_volume_liters,
    avg(revenue::DOUBLE / nullif(bottles_sold, 0)) AS avg_unit_price,
    (
        SELECT category_name_standardized FROM category_series c
        WHERE category_name_standardized IS NOT NULL
        GROUP BY category_name_standardized
        ORDER BY coalesce(sum(c.total_revenue), 0) DESC, category_name_standardized
        LIMIT 1
    ) AS top_category,
    (
        SELECT sum(share * share)
        FROM (
            SELECT sum(f.revenue)::DOUBLE / nullif(sum(sum(f.revenue)) OVER (), 0) AS share
            FROM fact f
            WHERE f.transaction_date IS NOT NULL AND vendor_name_standardized IS NOT NULL
            GROUP BY vendor_name_standardized
        )
    ) AS vendor_hhi,
    (SELECT count(*) FROM store_totals) AS store_count,
    (SELECT avg(s.total_revenue) FROM store_totals s) AS avg_store_revenue
FROM lines
