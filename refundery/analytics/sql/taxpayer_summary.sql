SELECT cnpj, count(*) AS claims,
    count(*) FILTER (phase = 'open') AS open_claims,
    count(*) FILTER (phase = 'granted') AS granted_claims,
    count(*) FILTER (phase = 'denied') AS denied_claims,
    count(*) FILTER (phase = 'withdrawn') AS withdrawn_claims,
    count(*) FILTER (phase = 'unknown') AS unknown_claims,
    min(data_transmissao) AS first_filed, max(data_transmissao) AS last_filed,
    granted_claims / nullif(granted_claims + denied_claims, 0) AS grant_rate
FROM current_claims
GROUP BY cnpj
