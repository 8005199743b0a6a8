SELECT
    feed_id, month_start, good_pages, missing_pages, finished,
    coalesce(found, 0) AS line_count,
    expected_rows,
    coalesce(missing_pages = 0 AND finished AND line_count = expected_rows, false) AS complete
FROM (
    SELECT
        feed_id,
        month_start,
        count(DISTINCT page_number) FILTER (records IS NOT NULL) AS good_pages,
        greatest(max(page_number), 0)
            - count(DISTINCT page_number) FILTER (records IS NOT NULL AND page_number >= 1) AS missing_pages,
        count(*) FILTER (len(records) = 0) > 0 AS finished
    FROM responses
    GROUP BY feed_id, month_start
)
LEFT JOIN (
    SELECT feed_id, month_start, count(DISTINCT invoice_id) AS found FROM page_records GROUP BY ALL
) USING (feed_id, month_start)
LEFT JOIN latest_checks USING (feed_id, month_start)
