SELECT table_name, row_count, coalesce(dollars, 0)::DOUBLE AS revenue
FROM (
    SELECT 'fact' AS table_name, count(*) AS row_count, sum(revenue) AS dollars FROM lines
    UNION ALL SELECT 'category_mart', count(*), sum(total_revenue) FROM category_series
    UNION ALL SELECT
        'vendor_mart',
        count(DISTINCT vendor_name_standardized) * (SELECT count(*) FROM spine),
        sum(revenue) FILTER (vendor_name_standardized IS NOT NULL AND year(sales_month) BETWEEN 2020 AND 2030)
    FROM fact
    UNION ALL SELECT
        'county_mart',
        count(DISTINCT county) * (SELECT count(*) FROM spine),
        sum(revenue) FILTER (year(sales_month) BETWEEN 2020 AND 2030)
    FROM core
    UNION ALL SELECT 'store_mart', count(*), sum(total_revenue) FROM store_totals
)
