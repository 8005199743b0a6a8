SELECT
    county,
    coalesce(sum(revenue), 0)::DOUBLE AS total_revenue,
    (row_number() OVER (ORDER BY total_revenue DESC, county))::INTEGER AS revenue_rank
FROM lines
WHERE transaction_date IS NOT NULL AND county <> 'UNASSIGNED'
GROUP BY county
