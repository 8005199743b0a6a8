SELECT invoice_id, transaction_date, coalesce(city, 'UNASSIGNED') AS city, coalesce(county, 'UNASSIGNED') AS county
FROM lines
