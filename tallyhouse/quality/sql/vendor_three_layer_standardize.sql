SELECT
    k.vendor_key,
    coalesce(whole.vendor_mapping_match, party.vendor_mapping_match, primary_name) AS vendor_name_standardized,
    CASE
        WHEN whole.vendor_mapping_match IS NOT NULL THEN 'MAPPED'
        WHEN party.vendor_mapping_match IS NOT NULL THEN 'SPLIT_MAPPED'
        ELSE 'FALLBACK'
    END AS layer,
    line_count,
    total_revenue
FROM (
    SELECT
        vendor_key,
        trim(
            regexp_replace(
                regexp_split_to_array(vendor_key, '[/;|]')[1],
                '[,. ]*\b(LLC|INC|INCORPORATED|CORP|CORPORATION|LTD)\b\.?',
                '',
                'g'
            ),
            ' '
        ) AS primary_name,
        count(*) AS line_count,
        sum(revenue)::DOUBLE AS total_revenue
    FROM lines
    WHERE vendor_key IS NOT NULL
    GROUP BY vendor_key
) k
LEFT JOIN vendor_lookup whole ON whole.vendor_key = k.vendor_key
LEFT JOIN vendor_lookup party ON party.vendor_key = k.primary_name
