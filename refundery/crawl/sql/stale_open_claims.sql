SELECT cnpj, count(*) AS stale_claims, max(as_of - data_processamento)::INT AS max_unchecked_days,
    min(coalesce(data_transmissao, DATE '2010-01-01')) AS data_inicial,
    max(coalesce(data_transmissao, as_of)) AS data_final
FROM (SELECT *, max(data_processamento) OVER () AS as_of FROM current_claims)
WHERE phase = 'open' AND cnpj IS NOT NULL AND as_of - data_processamento > 30
GROUP BY cnpj
