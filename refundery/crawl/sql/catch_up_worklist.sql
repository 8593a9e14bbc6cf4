WITH asked AS (SELECT * FROM call_log JOIN logged_runs USING (run_id)),
uncovered AS (
    SELECT tax_id, unnest(generate_series(min(data_inicial), any_value(last_day), INTERVAL 1 DAY))::DATE AS day
    FROM asked, (SELECT max(batch_date) AS last_day FROM crawl_runs WHERE run_type = 'scheduled')
    WHERE run_type = 'scheduled'
    GROUP BY tax_id
    EXCEPT
    SELECT tax_id, unnest(generate_series(data_inicial, data_final, INTERVAL 1 DAY))::DATE FROM asked WHERE NOT failed
),
needs AS (
    SELECT tax_id, day AS first_day, day AS last_day,
        day - (row_number() OVER (PARTITION BY tax_id ORDER BY day))::INT AS gap
    FROM uncovered
    UNION ALL
    SELECT printf('%014d', abs(cnpj)), coalesce(data_transmissao, DATE '2010-01-01'),
        coalesce(data_transmissao, as_of), NULL
    FROM (SELECT *, max(data_processamento) OVER () AS as_of FROM current_claims)
    WHERE phase = 'open' AND cnpj IS NOT NULL AND as_of - data_processamento > 30
)
SELECT tax_id, min(first_day) AS data_inicial, max(last_day) AS data_final, count(DISTINCT gap) AS gaps,
    count(gap) AS gap_days, count(*) - count(gap) AS stale_claims
FROM needs
GROUP BY tax_id
