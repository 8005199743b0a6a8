SELECT vendor_key, min(canonical_name) AS vendor_mapping_match FROM vendor_entries GROUP BY vendor_key
