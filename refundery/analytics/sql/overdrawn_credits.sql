SELECT number AS numero_perdcomp, tax_id, phase, credito_valor_centavos AS credit_cents,
    sum(debit.centavos)::BIGINT AS debit_cents, debit_cents - greatest(credit_cents, 0) AS excess_cents
FROM (SELECT *, unnest(debitos) AS debit FROM in_force WHERE NOT cancelled AND phase <> 'withdrawn')
WHERE credito_valor_centavos IS NOT NULL
GROUP BY number, tax_id, phase, credito_valor_centavos
HAVING excess_cents > 0
