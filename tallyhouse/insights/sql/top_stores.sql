SELECT
    store_id,
    store_name,
    s.total_revenue::DOUBLE AS total_revenue,
    (row_number() OVER (ORDER BY s.total_revenue DESC NULLS LAST, store_id))::INTEGER AS revenue_rank
FROM store_totals s
QUALIFY revenue_rank <= 10
