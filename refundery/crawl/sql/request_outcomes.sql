WITH last_calls AS (
    SELECT run_id, tax_id, detail FROM call_log
    QUALIFY row_number() OVER (PARTITION BY run_id, tax_id ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT run_id, tax_id, coalesce(detail, 'transport_error') AS detail,
    if(detail = 'with_data', 'with_data', 'without_data') AS outcome
FROM crawl_runs JOIN listed USING (file_name) LEFT JOIN last_calls USING (run_id, tax_id)
