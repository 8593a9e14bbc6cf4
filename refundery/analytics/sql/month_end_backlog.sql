WITH month_ends AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', first_load), last_load, INTERVAL 1 MONTH))) AS month_end
    FROM (SELECT min(data_processamento) AS first_load, max(data_processamento) AS last_load FROM served_claims)
),
states AS (
    SELECT month_end, numero_perdcomp, phase
    FROM phased_rows JOIN month_ends ON data_processamento <= month_end
    QUALIFY row_number() OVER (
        PARTITION BY month_end, numero_perdcomp ORDER BY data_processamento DESC, situacao DESC NULLS LAST
    ) = 1
)
SELECT month_end, phase, count(*) AS claims, count(*) FILTER (phase IS DISTINCT FROM earlier) AS entered
FROM (SELECT *, lag(phase) OVER (PARTITION BY numero_perdcomp ORDER BY month_end) AS earlier FROM states)
GROUP BY ALL
