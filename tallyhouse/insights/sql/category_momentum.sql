SELECT
    category_name_standardized,
    avg(mom_growth_pct) AS avg_mom_growth,
    (row_number() OVER (ORDER BY avg_mom_growth DESC NULLS LAST, category_name_standardized))::INTEGER AS momentum_rank,
    (SELECT avg(mom_growth_pct) FROM category_series) AS market_avg_growth
FROM category_series
WHERE category_name_standardized IS NOT NULL
GROUP BY category_name_standardized
