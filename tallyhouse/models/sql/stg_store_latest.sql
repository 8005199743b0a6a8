SELECT
    store_id,
    store_name,
    coalesce(city, 'UNASSIGNED') AS city,
    coalesce(county, 'UNASSIGNED') AS county,
    _dlt_load_id AS ingested_at
FROM lines
WHERE store_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY store_id ORDER BY _dlt_load_id DESC, transaction_date DESC NULLS LAST, invoice_id DESC
) = 1
