SELECT category_name_standardized, sales_month, avg(c.mom_growth_pct) AS mom_growth_pct
FROM category_series c
WHERE category_name_standardized IS NOT NULL AND c.mom_growth_pct IS NOT NULL
GROUP BY category_name_standardized, sales_month
