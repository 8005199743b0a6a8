SELECT
    store_id,
    (row_number() OVER (PARTITION BY store_id ORDER BY valid_from))::INTEGER AS version,
    * EXCLUDE (store_id)
FROM store_versions
