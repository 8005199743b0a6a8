SELECT
    first(county ORDER BY revenue DESC, county) FILTER (county <> 'UNASSIGNED') AS leading_county,
    count(*) FILTER (county <> 'UNASSIGNED') AS counties_covered,
    99::BIGINT AS counties_total,
    coalesce(sum(revenue) FILTER (county = 'UNASSIGNED'), 0)::DOUBLE AS unassigned_revenue,
    coalesce(sum(revenue), 0)::DOUBLE AS total_revenue,
    CASE WHEN total_revenue > 0 THEN unassigned_revenue / total_revenue ELSE 0 END AS leakage_pct
FROM (SELECT county, coalesce(sum(revenue), 0) AS revenue FROM core WHERE transaction_date IS NOT NULL GROUP BY county)
