SELECT
    vendor_name_standardized,
    dollars::DOUBLE AS total_revenue,
    (row_number() OVER by_revenue)::INTEGER AS revenue_rank,
    revenue_rank <= 10 AS is_top_ten,
    (sum(dollars) OVER by_revenue)::DOUBLE / market AS cum_pct,
    sum(pow(dollars / market, 2)) OVER () AS hhi_index
FROM (
    SELECT
        vendor_name_standardized,
        coalesce(sum(revenue) FILTER (transaction_date IS NOT NULL), 0) AS dollars,
        nullif(sum(dollars) OVER (), 0) AS market
    FROM fact
    WHERE vendor_name_standardized IS NOT NULL
    GROUP BY vendor_name_standardized
)
WINDOW by_revenue AS (ORDER BY dollars DESC, vendor_name_standardized)
