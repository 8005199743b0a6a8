WITH cells AS (
    SELECT
        column_name,
        value,
        weight,
        CASE
            WHEN column_name = 'date'
                THEN try_cast(regexp_extract(value, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(T[0-9:.Z+-]+)?$', 1) AS DATE) IS NULL
            WHEN column_name IN ('pack', 'sale_bottles')
                THEN NOT regexp_full_match(coalesce(value, ''), ' *[+-]?[0-9]+ *')
            WHEN column_name IN (
                'bottle_volume_ml',
                'state_bottle_cost',
                'state_bottle_retail',
                'sale_dollars',
                'sale_liters',
                'sale_gallons'
            )
                THEN NOT regexp_full_match(coalesce(value, ''), ' *[+-]?[0-9]+(\.[0-9]+)? *')
        END AS is_unreadable
    -- A weightless row of nulls gives an empty table a profile too.
    FROM (SELECT *, 1 AS weight FROM sales_raw UNION ALL BY NAME SELECT 0 AS weight)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (weight))))
)
SELECT
    column_name,
    sum(weight)::BIGINT AS row_count,
    row_count - count(value) AS null_count,
    count(*) FILTER (regexp_full_match(value, '\s*')) AS blank_count,
    count(DISTINCT value) AS distinct_count,
    sum(is_unreadable::INTEGER * (value IS NOT NULL)::INTEGER)::BIGINT AS unreadable_count
FROM cells
GROUP BY column_name
