WITH next_vendors AS (
    SELECT
        upper(trim(regexp_replace(raw_vendor_name, '\s+', ' ', 'g'), ' ')) AS vendor_key,
        min(trim(canonical_vendor_name, E' \t\n\f\r')) AS next_vendor
    FROM vendor_mapping_next GROUP BY ALL
), next_categories AS (
    SELECT
        upper(trim(regexp_replace(raw_category_name, '\s+', ' ', 'g'), ' ')) AS category_key,
        min(trim(canonical_category, E' \t\n\f\r')) AS next_category,
        min(trim(category_group, E' \t\n\f\r')) AS next_group,
        min(trim(spirit_type, E' \t\n\f\r')) AS next_type
    FROM category_mapping_next GROUP BY ALL
), compared AS (
    SELECT
        unnest(['vendor', 'category', 'category_group', 'spirit_type']) AS attribute,
        sales_month,
        unnest([vendor_name_standardized, category_name_standardized, category_group, spirit_type]) AS old_value,
        unnest([
            coalesce(next_vendor, vendor_name), coalesce(next_category, category_name),
            coalesce(next_group, 'OTHER'), coalesce(next_type, 'OTHER')]) AS new_value,
        coalesce(revenue, 0) AS revenue
    FROM fact LEFT JOIN next_vendors USING (vendor_key) LEFT JOIN next_categories USING (category_key)
)
SELECT
    attribute, sales_month, old_value, new_value, count(*) AS line_count, sum(revenue)::DOUBLE AS moved_revenue,
    (sum(sum(revenue)) OVER (PARTITION BY attribute, sales_month, new_value))::DOUBLE AS restated_revenue
FROM compared
GROUP BY attribute, sales_month, old_value, new_value
QUALIFY old_value != new_value
