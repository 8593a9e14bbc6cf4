WITH latest_runs AS (
    SELECT file_name, run_id FROM crawl_runs WHERE run_type = 'full'
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY started_at DESC, run_id DESC) = 1
)
SELECT * EXCLUDE (run_id, tax_id)
FROM crawled_gold SEMI JOIN (SELECT * FROM latest_runs JOIN listed USING (file_name)) USING (run_id, tax_id)
