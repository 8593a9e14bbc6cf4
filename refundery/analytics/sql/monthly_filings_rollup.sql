SELECT CASE grouping(filing_month, tipo_credito, tipo_documento)
        WHEN 0 THEN 'document' WHEN 1 THEN 'credit' WHEN 3 THEN 'month' ELSE 'total'
    END AS level_name,
    filing_month, tipo_credito, tipo_documento, count(*) AS claims, count(DISTINCT cnpj) AS taxpayers
FROM (SELECT *, date_trunc('month', data_transmissao)::DATE AS filing_month FROM current_claims)
GROUP BY ROLLUP (filing_month, tipo_credito, tipo_documento)
HAVING claims > 0
