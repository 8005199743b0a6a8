SELECT
    m AS month_start_date,
    year(m)::INTEGER AS year,
    month(m)::INTEGER AS month_number,
    strftime(m, '%Y-%m') AS year_month_string,
    m IN (SELECT sales_month FROM spine) AS in_spine
FROM (SELECT unnest(generate_series(DATE '2020-01-01', DATE '2030-12-01', INTERVAL 1 MONTH))::DATE AS m)
