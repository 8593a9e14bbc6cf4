WITH daily AS (
    SELECT numero_perdcomp, data_processamento AS day, max(situacao) AS status
    FROM served_claims WHERE situacao IS NOT NULL GROUP BY ALL
),
stretches AS (
    SELECT * FROM daily QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY numero_perdcomp ORDER BY day)
),
steps AS (
    SELECT numero_perdcomp, status AS from_status, lead(status) OVER in_order AS to_status,
        lead(day) OVER in_order - day AS stay
    FROM stretches WINDOW in_order AS (PARTITION BY numero_perdcomp ORDER BY day)
)
SELECT from_status, to_status, count(*) AS moves, count(DISTINCT numero_perdcomp) AS claims,
    avg(stay) AS mean_stay_days, count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share
FROM steps
WHERE to_status IS NOT NULL
GROUP BY from_status, to_status
