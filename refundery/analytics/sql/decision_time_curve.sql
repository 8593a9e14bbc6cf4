WITH followed AS (
    SELECT max(tipo_credito) AS tipo_credito, min(data_transmissao) AS filed,
        min(data_processamento) FILTER (phase IN ('granted', 'denied')) AS decided_on,
        coalesce(decided_on, max(data_processamento)) - filed AS days
    FROM phased_rows
    GROUP BY numero_perdcomp
    HAVING days >= 0 AND filed >= (SELECT min(data_processamento) FROM served_claims)
),
steps AS (
    SELECT tipo_credito, days, count(*) AS ended, count(decided_on) AS decisions,
        sum(count(*)) OVER (PARTITION BY tipo_credito ORDER BY days DESC) AS at_risk
    FROM followed GROUP BY tipo_credito, days
)
SELECT tipo_credito, horizon_days, sum(ended)::BIGINT AS claims,
    sum(if(days <= horizon_days, decisions, 0))::BIGINT AS decided,
    product(if(days <= horizon_days, 1 - decisions / at_risk, 1)) AS undecided_share
FROM (SELECT *, unnest([30, 60, 90, 180, 365]) AS horizon_days FROM steps)
GROUP BY ALL
