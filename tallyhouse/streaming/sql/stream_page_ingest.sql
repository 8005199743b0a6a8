SELECT
    month_start,
    count(*) AS response_count,
    count(*) FILTER (records IS NULL) AS rejected_responses,
    (SELECT count(*) FROM page_records p WHERE is_accepted AND p.month_start = r.month_start) AS accepted_records,
    (SELECT count(*) FROM winning_records w WHERE w.month_start = r.month_start) AS line_count,
    (
        SELECT coalesce(sum(revenue), 0)::DOUBLE FROM winning_records w WHERE w.month_start = r.month_start
    ) AS total_revenue
FROM responses r
GROUP BY month_start
