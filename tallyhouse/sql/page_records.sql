-- Every record of a good page.
SELECT
    *,
    record ->> 'invoice_line_no' AS invoice_id,
    try_cast(
        regexp_extract(record ->> 'date', '^([0-9]{4}-[0-9]{2}-[0-9]{2})(T[0-9:.Z+-]+)?$', 1) AS DATE
    ) AS transaction_date,
    try_cast(
        regexp_extract(record ->> 'sale_dollars', '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DECIMAL(30, 8)
    ) AS revenue,
    invoice_id IS NOT NULL AND date_trunc('month', transaction_date) = month_start AS is_accepted
FROM (
    SELECT response_id, feed_id, month_start, unnest(records) AS record, generate_subscripts(records, 1) AS position
    FROM responses
)
