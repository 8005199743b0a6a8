SELECT * FROM source_counts
QUALIFY row_number() OVER (PARTITION BY feed_id, month_start ORDER BY checked_at DESC, expected_rows DESC) = 1
