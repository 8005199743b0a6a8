-- The cleaned store snapshots, without copies.
SELECT DISTINCT
    store_id,
    batch_date,
    upper(trim(store_name, E' \t\n\f\r')) AS store_name,
    coalesce(upper(trim(city, E' \t\n\f\r')), 'UNASSIGNED') AS city,
    coalesce(upper(trim(county, E' \t\n\f\r')), 'UNASSIGNED') AS county
FROM store_snapshots
