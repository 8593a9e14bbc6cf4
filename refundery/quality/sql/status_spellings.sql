WITH seen AS (
    SELECT situacao, count(*) AS row_count, min(day) AS first_seen, max(day) AS last_seen
    FROM (
        SELECT numero_perdcomp, situacao, data_processamento AS day FROM served_claims
        UNION ALL
        SELECT numero_perdcomp, situacao, batch_date FROM bronze_claims
    )
    WHERE situacao IS NOT NULL AND regexp_matches(numero_perdcomp, '[0-9]')
    GROUP BY situacao
)
SELECT seen.*, max(code.situacao) AS likely_status, arg_max(code.phase, code.situacao) AS phase
FROM seen
LEFT JOIN status_codes AS code
    ON trim(regexp_replace(upper(strip_accents(seen.situacao)), '[^A-Z0-9]+', ' ', 'g'))
        = nullif(trim(regexp_replace(upper(strip_accents(code.situacao)), '[^A-Z0-9]+', ' ', 'g')), '')
WHERE seen.situacao NOT IN (SELECT situacao FROM status_codes)
GROUP BY ALL
