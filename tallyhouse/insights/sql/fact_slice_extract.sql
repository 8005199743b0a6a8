SELECT
    invoice_id, transaction_date, store_id, item_id, vendor_name_standardized, category_name_standardized,
    revenue::DOUBLE AS revenue, volume_liters_sold::DOUBLE AS volume_liters_sold
FROM fact
WHERE transaction_date BETWEEN DATE '2024-02-15' AND DATE '2025-02-14'
    AND category_name_standardized IN ('CLEAR VODKA', 'BARREL MALT', 'TRIAL LISTINGS')
    AND vendor_name_standardized IN (
        SELECT vendor_name_standardized FROM fact WHERE vendor_name_standardized IS NOT NULL
        GROUP BY ALL ORDER BY count(*) DESC, vendor_name_standardized LIMIT 5
    )
