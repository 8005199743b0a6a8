SELECT invoice_id, measure, given::DOUBLE AS stated, product AS implied, round(given - product, 8) AS excess
FROM (
    SELECT invoice_id, 'revenue' AS measure, revenue AS given, bottles_sold * state_bottle_retail::DOUBLE AS product
    FROM lines
    UNION ALL
    SELECT invoice_id, 'volume_liters_sold', volume_liters_sold, bottles_sold * bottle_volume_ml::DOUBLE / 1000
    FROM lines
)
WHERE abs(excess) > 0.01
