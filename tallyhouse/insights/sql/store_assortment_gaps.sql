WITH placed AS (
    SELECT store_id, county FROM store_versions WHERE is_current AND county NOT IN ('', 'UNASSIGNED')
), bought AS (
    SELECT DISTINCT store_id, placed.county, item_id
    FROM lines JOIN placed USING (store_id) WHERE item_id IS NOT NULL AND revenue > 0
), reach AS (
    SELECT county, item_id, count(*) AS buying_stores FROM bought GROUP BY ALL
), buyers AS (
    SELECT county, count(DISTINCT store_id) AS buyers FROM bought GROUP BY ALL
)
SELECT
    store_id,
    (row_number() OVER (PARTITION BY store_id ORDER BY buying_stores DESC, item_id))::INT AS gap_rank,
    county, item_id, buying_stores, buying_stores / buyers AS penetration
FROM placed JOIN reach USING (county) JOIN buyers USING (county) ANTI JOIN bought USING (store_id, item_id)
QUALIFY gap_rank <= 10
