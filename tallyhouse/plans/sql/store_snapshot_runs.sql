WITH runs(valid_from, loaded_before) AS (
    VALUES
        (TIMESTAMP '2024-01-01', '1704067200'),
        (TIMESTAMP '2025-01-01', '1735689600'),
        (TIMESTAMP '2026-01-01', NULL)
), run_lines AS (
    SELECT * FROM deliveries
    JOIN runs ON loaded_before IS NULL OR _dlt_load_id < loaded_before
    QUALIFY row_number() OVER (PARTITION BY valid_from, invoice_id ORDER BY _dlt_load_id DESC, _dlt_id DESC) = 1
), run_stores AS (
    SELECT
        store_id,
        valid_from,
        store_name,
        coalesce(city, 'UNASSIGNED') AS city,
        coalesce(county, 'UNASSIGNED') AS county
    FROM run_lines
    WHERE store_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY valid_from, store_id ORDER BY _dlt_load_id DESC, transaction_date DESC NULLS LAST, invoice_id DESC
    ) = 1
)
SELECT *, lead(valid_from) OVER (PARTITION BY store_id ORDER BY valid_from) AS valid_to, valid_to IS NULL AS is_current
FROM (
    SELECT * FROM run_stores
    QUALIFY [store_name, city, county] IS DISTINCT FROM lag([store_name, city, county]) OVER (
        PARTITION BY store_id ORDER BY valid_from
    )
)
