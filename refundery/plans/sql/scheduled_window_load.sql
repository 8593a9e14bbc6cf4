WITH batch AS (SELECT max(batch_date) AS day FROM crawl_runs WHERE run_type = 'scheduled')
SELECT * FROM served_claims
UNION ALL
SELECT crawled_gold.* EXCLUDE (run_id, tax_id, data_processamento), day
FROM crawled_gold
JOIN logged_runs USING (run_id)
JOIN batch ON data_inicial = day - 2 AND data_final = day
WHERE run_type = 'scheduled'
