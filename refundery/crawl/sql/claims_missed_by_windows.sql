WITH returned AS (SELECT number, tax_id, filed, run_type FROM typed_records JOIN crawl_runs USING (run_id)),
missed AS (
    SELECT number AS numero_perdcomp, tax_id, min(filed) AS data_transmissao
    FROM returned ANTI JOIN (SELECT number FROM returned WHERE run_type = 'scheduled') USING (number)
    WHERE run_type = 'full' AND number IS NOT NULL
    GROUP BY ALL
)
SELECT numero_perdcomp, tax_id, data_transmissao, count(*) AS covering_calls
FROM missed JOIN call_log USING (tax_id) JOIN logged_runs USING (run_id)
WHERE run_type = 'scheduled' AND NOT failed AND data_transmissao BETWEEN data_inicial AND data_final
GROUP BY ALL
