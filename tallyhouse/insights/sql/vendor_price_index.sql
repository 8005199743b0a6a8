WITH items AS (
    SELECT vendor_name_standardized AS vendor, sales_month, item_id, sum(revenue) AS dollars, sum(bottles_sold) AS bottles
    FROM fact
    WHERE vendor IS NOT NULL AND sales_month IS NOT NULL AND item_id IS NOT NULL AND revenue > 0 AND bottles_sold > 0
    GROUP BY ALL
), months AS (
    SELECT *, lag(sales_month) OVER (PARTITION BY vendor ORDER BY sales_month) AS base_month
    FROM (SELECT DISTINCT vendor, sales_month FROM items)
), links AS (
    SELECT
        months.vendor AS vendor_name_standardized, months.sales_month, base_month, count(base.item_id) AS matched_items,
        sum(base.bottles * (now.dollars / now.bottles)) / sum(base.dollars) AS price_link
    FROM months JOIN items AS now USING (vendor, sales_month)
    LEFT JOIN items AS base ON base.vendor = now.vendor AND base.item_id = now.item_id AND base.sales_month = base_month
    GROUP BY ALL
)
SELECT
    *, 100 * product(coalesce(price_link, 1)) OVER (PARTITION BY vendor_name_standardized ORDER BY sales_month) AS price_index
FROM links
