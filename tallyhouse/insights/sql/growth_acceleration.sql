SELECT
    sales_month,
    category_name_standardized,
    category_group,
    total_revenue::DOUBLE AS total_revenue,
    mom_growth_pct,
    yoy_growth_pct,
    (mom_growth_pct - lag(mom_growth_pct) OVER series)
        * (units * lag(units, 2) OVER series != lag(units) OVER series * lag(units) OVER series)::INT AS acceleration,
    CASE sign(acceleration) WHEN 1 THEN 'ACCELERATING' WHEN -1 THEN 'DECELERATING' END AS momentum
FROM (SELECT *, (total_revenue * 100000000)::HUGEINT AS units FROM category_series)
WHERE category_name_standardized IS NOT NULL
WINDOW series AS (PARTITION BY category_name_standardized, category_group ORDER BY sales_month)
