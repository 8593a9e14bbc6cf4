SELECT * EXCLUDE (run_id, tax_id)
FROM crawled_gold
WHERE run_id IN (SELECT run_id FROM crawl_runs WHERE run_type = 'scheduled')
