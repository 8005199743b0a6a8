SELECT
    store_id,
    store_name,
    city,
    county,
    CAST(batch_date AS TIMESTAMP) AS valid_from,
    lead(valid_from) OVER (PARTITION BY store_id ORDER BY batch_date) AS valid_to,
    valid_to IS NULL AS is_current
FROM (
    SELECT * FROM sightings
    QUALIFY [store_name, city, county] IS DISTINCT FROM lag([store_name, city, county]) OVER (
        PARTITION BY store_id ORDER BY batch_date
    )
)
