SELECT
    county,
    count(*) AS row_count,
    (row_number() OVER (ORDER BY count(*) DESC, county))::INTEGER AS count_rank,
    count(*) OVER () AS distinct_counties,
    (SELECT count(*) FROM sales_raw WHERE county IS NULL) AS null_rows
FROM sales_raw
WHERE county IS NOT NULL
GROUP BY county
QUALIFY count_rank <= 20
