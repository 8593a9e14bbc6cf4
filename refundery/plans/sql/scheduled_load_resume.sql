WITH batch AS (SELECT max(batch_date) AS batch_date FROM crawl_runs WHERE run_type = 'scheduled'),
loaded AS (
    SELECT number FROM typed_records JOIN crawl_runs USING (run_id) JOIN batch USING (batch_date)
    WHERE run_type = 'scheduled'
)
SELECT stage_name, (SELECT batch_date FROM batch) AS batch_date, row_count
FROM (
    SELECT 'bronze' AS stage_name, count(*) AS row_count FROM loaded
    UNION ALL SELECT 'silver', count(*) FROM loaded
    UNION ALL SELECT 'gold', count(number) FROM loaded
    UNION ALL SELECT 'serving', count(number) + (SELECT count(*) FROM served_claims) FROM loaded
)
