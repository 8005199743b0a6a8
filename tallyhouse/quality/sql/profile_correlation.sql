WITH numbers AS (
    SELECT
        row_number() OVER () AS row_id,
        try_cast(regexp_extract(
            COLUMNS(['state_bottle_cost', 'state_bottle_retail', 'sale_bottles', 'sale_dollars', 'sale_liters']),
            '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1
        ) AS DOUBLE) AS '\0'
    -- A row of nulls counts for no pair, but gives an empty table a matrix too.
    FROM (SELECT * FROM sales_raw UNION ALL BY NAME SELECT NULL AS store)
), cells AS MATERIALIZED (
    SELECT * FROM (SELECT *, CASE WHEN sale_dollars <= 0 THEN 'RETURN' ELSE 'SALE' END AS kind FROM numbers)
    UNPIVOT INCLUDE NULLS (
        value FOR measure IN (state_bottle_cost, state_bottle_retail, sale_bottles, sale_dollars, sale_liters)
    )
)
SELECT
    scope,
    a.measure AS column_a,
    b.measure AS column_b,
    count(*) FILTER (counts) AS pair_count,
    CASE WHEN count(DISTINCT a.value) FILTER (counts) > 1 AND count(DISTINCT b.value) FILTER (counts) > 1
        THEN corr(a.value, b.value) FILTER (counts)
    END AS correlation
FROM cells a
JOIN cells b USING (row_id),
    LATERAL (
        SELECT scope, scope IN ('ALL', a.kind) AND a.value IS NOT NULL AND b.value IS NOT NULL AS counts
        FROM unnest(['ALL', 'SALE', 'RETURN']) scopes(scope)
    )
GROUP BY scope, a.measure, b.measure
