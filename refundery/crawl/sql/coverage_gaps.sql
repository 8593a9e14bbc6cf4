WITH asked AS (
    SELECT DISTINCT tax_id, run_type, failed, data_inicial, data_final FROM call_log JOIN logged_runs USING (run_id)
),
due AS (
    SELECT tax_id, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day
    FROM (
        SELECT tax_id, min(data_inicial) AS first_day,
            (SELECT max(batch_date) FROM crawl_runs WHERE run_type = 'scheduled') AS last_day
        FROM asked WHERE run_type = 'scheduled' GROUP BY tax_id
    )
),
uncovered AS (
    SELECT *, day - (row_number() OVER (PARTITION BY tax_id ORDER BY day))::INT AS stretch
    FROM due
    WHERE NOT EXISTS (
        SELECT 1 FROM asked WHERE tax_id = due.tax_id AND NOT failed AND day BETWEEN data_inicial AND data_final
    )
)
SELECT tax_id, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS gap_days
FROM uncovered
GROUP BY tax_id, stretch
