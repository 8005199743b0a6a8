WITH grid AS (
    SELECT
        s.sales_month,
        c.county,
        coalesce(sum(l.revenue), 0) AS revenue,
        coalesce(sum(l.volume_liters_sold), 0) AS volume,
        count(l.invoice_id) AS transaction_count,
        count(DISTINCT l.store_id) AS active_stores
    FROM (SELECT DISTINCT county FROM core WHERE county IS NOT NULL) c
    JOIN spine s ON true
    LEFT JOIN core l ON l.sales_month = s.sales_month AND l.county = c.county
    GROUP BY ALL
), shares AS (
    SELECT
        sales_month,
        county,
        revenue::DOUBLE AS total_revenue,
        volume::DOUBLE AS total_volume,
        transaction_count,
        active_stores,
        (sum(revenue) OVER (PARTITION BY sales_month))::DOUBLE AS state_total_revenue,
        (sum(volume) OVER (PARTITION BY sales_month))::DOUBLE AS state_total_volume,
        total_revenue / nullif(state_total_revenue, 0) AS revenue_share,
        total_volume / nullif(state_total_volume, 0) AS volume_share,
        lag(total_revenue, 1) OVER in_order AS prev_month_revenue,
        lag(total_revenue, 12) OVER in_order AS prev_year_revenue,
        (total_revenue - prev_month_revenue) / nullif(prev_month_revenue, 0) AS mom_growth_pct,
        (total_revenue - prev_year_revenue) / nullif(prev_year_revenue, 0) AS yoy_growth_pct,
        total_revenue / nullif(avg(revenue) OVER (PARTITION BY month(sales_month)), 0) AS seasonality_index,
        revenue_share * revenue_share AS revenue_share_squared
    FROM grid
    WINDOW in_order AS (PARTITION BY county ORDER BY sales_month)
)
SELECT *, sum(revenue_share_squared) OVER (PARTITION BY sales_month) AS hhi_index FROM shares
