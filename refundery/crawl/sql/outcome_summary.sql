WITH last_calls AS (
    SELECT run_id, tax_id, detail FROM call_log
    QUALIFY row_number() OVER (PARTITION BY run_id, tax_id ORDER BY fetched_at DESC, response_id DESC) = 1
),
ended AS (
    SELECT run_type, batch_date, tax_id, coalesce(detail, 'transport_error') AS detail
    FROM crawl_runs JOIN listed USING (file_name) LEFT JOIN last_calls USING (run_id, tax_id)
)
SELECT run_type, batch_date, if(detail = 'with_data', 'with_data', 'without_data') AS outcome, detail,
    count(*) AS requests, count(DISTINCT tax_id) AS tax_ids,
    count(*) / sum(count(*)) OVER (PARTITION BY run_type, batch_date) AS share
FROM ended
GROUP BY run_type, batch_date, detail
