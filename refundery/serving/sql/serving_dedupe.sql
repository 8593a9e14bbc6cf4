SELECT * EXCLUDE (phase)
FROM current_claims
JOIN (
    SELECT numero_perdcomp, count(*) AS copies, min(data_processamento) AS first_loaded
    FROM served_claims
    GROUP BY numero_perdcomp
) USING (numero_perdcomp)
