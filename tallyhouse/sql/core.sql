-- The lines with geography joined back by invoice and date.
SELECT
    l.* REPLACE (g.city AS city, g.county AS county),
    CASE WHEN revenue <= 0 THEN 'RETURN' ELSE 'SALE' END AS transaction_type
FROM lines l
LEFT JOIN (
    SELECT invoice_id, transaction_date, coalesce(city, 'UNASSIGNED') AS city, coalesce(county, 'UNASSIGNED') AS county
    FROM lines
) g ON g.invoice_id = l.invoice_id AND g.transaction_date = l.transaction_date
