SELECT left(repeat('0', 14 - length(holder)) || holder, 8) AS holder_group, left(tax_id, 8) AS filer_group,
    count(*) AS claims, count(*) FILTER (phase = 'denied') AS denied_claims,
    sum(credito_valor_centavos)::BIGINT AS credit_cents
FROM (SELECT *, nullif(regexp_replace(credito_detentor_ni, '[^0-9]', '', 'g'), '') AS holder FROM in_force)
WHERE holder_group <> filer_group AND NOT cancelled AND phase <> 'withdrawn' AND credito_valor_centavos > 0
GROUP BY ALL
