SELECT * REPLACE (
    total_revenue::DOUBLE AS total_revenue,
    total_volume::DOUBLE AS total_volume,
    prev_month_revenue::DOUBLE AS prev_month_revenue,
    prev_year_revenue::DOUBLE AS prev_year_revenue
)
FROM category_series
