SELECT debit.receita AS receita, phase, count(*) AS debits, count(DISTINCT number) AS claims,
    coalesce(sum(debit.centavos), 0)::BIGINT AS total_cents, max(debit.centavos) AS max_cents
FROM (SELECT number, phase, unnest(debitos) AS debit FROM latest_silver)
WHERE debit IS NOT NULL
GROUP BY ALL
