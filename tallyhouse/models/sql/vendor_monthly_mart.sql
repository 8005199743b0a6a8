WITH grid AS (
    SELECT
        s.sales_month,
        v.vendor_name_standardized,
        coalesce(sum(f.revenue), 0) AS revenue,
        coalesce(sum(f.volume_liters_sold), 0) AS volume,
        count(f.invoice_id) AS transaction_count
    FROM (SELECT DISTINCT vendor_name_standardized FROM fact WHERE vendor_name_standardized IS NOT NULL) v
    JOIN spine s ON true
    LEFT JOIN fact f ON f.sales_month = s.sales_month AND f.vendor_name_standardized = v.vendor_name_standardized
    GROUP BY ALL
), shares AS (
    SELECT
        sales_month,
        vendor_name_standardized,
        revenue::DOUBLE AS total_revenue,
        volume::DOUBLE AS total_volume,
        transaction_count,
        (sum(revenue) OVER (PARTITION BY sales_month))::DOUBLE AS state_total_revenue,
        (sum(volume) OVER (PARTITION BY sales_month))::DOUBLE AS state_total_volume,
        total_revenue / nullif(state_total_revenue, 0) AS revenue_share,
        total_volume / nullif(state_total_volume, 0) AS volume_share,
        lag(total_revenue, 1) OVER in_order AS prev_month_revenue,
        lag(total_revenue, 12) OVER in_order AS prev_year_revenue,
        (total_revenue - prev_month_revenue) / nullif(prev_month_revenue, 0) AS mom_growth_pct,
        (total_revenue - prev_year_revenue) / nullif(prev_year_revenue, 0) AS yoy_growth_pct,
        revenue_share * revenue_share AS revenue_share_squared
    FROM grid
    WINDOW in_order AS (PARTITION BY vendor_name_standardized ORDER BY sales_month)
)
SELECT *, sum(revenue_share_squared) OVER (PARTITION BY sales_month) AS hhi_index FROM shares
