SELECT
    *,
    (row_number() OVER (ORDER BY efficiency DESC NULLS LAST, store_id))::INTEGER AS efficiency_rank,
    avg(efficiency) OVER () AS portfolio_efficiency
FROM (
    SELECT
        store_id,
        store_name,
        s.total_revenue::DOUBLE AS total_revenue,
        s.total_volume_liters::DOUBLE AS total_volume_liters,
        s.total_revenue::DOUBLE / nullif(s.total_volume_liters, 0) AS efficiency
    FROM store_totals s
)
QUALIFY efficiency_rank <= 10
