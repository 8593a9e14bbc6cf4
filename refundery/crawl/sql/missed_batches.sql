WITH scheduled AS (SELECT file_name, batch_date FROM crawl_runs WHERE run_type = 'scheduled'),
days AS (
    SELECT file_name, unnest(generate_series(first_batch, last_batch, INTERVAL 1 DAY))::DATE AS batch_date
    FROM (
        SELECT file_name, min(batch_date) AS first_batch, max(max(batch_date)) OVER () AS last_batch
        FROM scheduled GROUP BY file_name
    )
)
SELECT file_name, batch_date, batch_date - 2 AS data_inicial, batch_date AS data_final
FROM days ANTI JOIN scheduled USING (file_name, batch_date)
WHERE dayofmonth(batch_date) % 2 = 1
