SELECT
    vendor_name,
    count(*) AS row_count,
    upper(trim(regexp_replace(vendor_name, '\s+', ' ', 'g'), ' ')) AS normalized_name,
    upper(trim(regexp_replace(vendor_name, suffix, '', 'gi'), E' \t\n\f\r')) AS without_suffix,
    upper(
        trim(regexp_replace(regexp_split_to_array(vendor_name, '[/;|]')[1], suffix, '', 'gi'), E' \t\n\f\r')
    ) AS primary_name
FROM (SELECT vendor_name, '[,.\s]*\b(LLC|INC|INCORPORATED|CORP|CORPORATION|LTD)\b\.?' AS suffix FROM sales_raw)
WHERE vendor_name IS NOT NULL
GROUP BY vendor_name, suffix
