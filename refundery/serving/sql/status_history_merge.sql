WITH daily AS (
    SELECT regexp_replace(numero_perdcomp, '[^0-9]', '', 'g') AS number, day, max(situacao) AS situacao
    FROM (
        SELECT numero_perdcomp, data_processamento AS day, situacao FROM served_claims
        UNION ALL
        SELECT numero_perdcomp, batch_date, situacao FROM bronze_claims
    )
    WHERE number <> '' AND situacao IS NOT NULL
    GROUP BY ALL
),
stretches AS (
    SELECT number, situacao, min(day) AS valid_from, max(day) AS last_seen
    FROM (
        SELECT *, row_number() OVER (PARTITION BY number ORDER BY day)
            - row_number() OVER (PARTITION BY number, situacao ORDER BY day) AS stretch
        FROM daily
    )
    GROUP BY number, situacao, stretch
)
SELECT number AS numero_perdcomp, (row_number() OVER in_order)::INT AS period_no, situacao, valid_from,
    lead(valid_from) OVER in_order AS valid_to, last_seen
FROM stretches
WINDOW in_order AS (PARTITION BY number ORDER BY valid_from)
