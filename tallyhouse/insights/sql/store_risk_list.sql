SELECT *, count(*) OVER () AS risk_store_count
FROM (
    SELECT
        store_id,
        store_name,
        s.total_revenue::DOUBLE AS total_revenue,
        (s.total_revenue * count(s.total_revenue) OVER () - sum(s.total_revenue) OVER ())
            / count(s.total_revenue) OVER () AS variance
    FROM store_totals s
)
WHERE variance < -20000
