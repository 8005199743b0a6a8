SELECT
    d AS date_day,
    year(d)::INTEGER AS year,
    month(d)::INTEGER AS month,
    day(d)::INTEGER AS day,
    quarter(d)::INTEGER AS quarter,
    strftime(d, '%Y-%m') AS year_month,
    date_trunc('month', d)::DATE AS month_start_date,
    last_day(d) AS month_end_date,
    year(d) || '-Q' || quarter(d) AS year_quarter,
    (dayofweek(d) + 1)::INTEGER AS day_of_week,
    dayname(d) AS day_name,
    strftime(d, '%U')::INTEGER AS week_of_year,
    week(d)::INTEGER AS iso_week,
    isodow(d) >= 6 AS is_weekend,
    day(d) = 1 AS is_month_start,
    d = last_day(d) AS is_month_end,
    is_month_start AND month(d) % 3 = 1 AS is_quarter_start,
    is_month_end AND month(d) % 3 = 0 AS is_quarter_end,
    is_month_start AND month(d) = 1 AS is_year_start,
    is_month_end AND month(d) = 12 AS is_year_end,
    (SELECT count(*) FROM lines WHERE transaction_date = d) AS line_count
FROM (SELECT unnest(generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY))::DATE AS d)
