WITH places AS (
    SELECT invoice_id, nullif(county, '') AS county, nullif(city, '') AS city, nullif(zipcode, '') AS zipcode FROM lines
), commonest AS (
    SELECT basis, place, county, count(*) / sum(count(*)) OVER (PARTITION BY basis, place) AS support
    FROM places UNPIVOT (place FOR basis IN (zipcode, city))
    WHERE county IS NOT NULL
    GROUP BY basis, place, county
    QUALIFY row_number() OVER (PARTITION BY basis, place ORDER BY count(*) DESC, county) = 1
)
SELECT
    invoice_id,
    coalesce(z.county, c.county, 'UNASSIGNED') AS proposed_county,
    upper(coalesce(z.basis, c.basis, 'none')) AS basis,
    coalesce(z.support, c.support) AS support
FROM places p
LEFT JOIN commonest z ON z.basis = 'zipcode' AND z.place = p.zipcode
LEFT JOIN commonest c ON c.basis = 'city' AND c.place = p.city
WHERE p.county IS NULL
