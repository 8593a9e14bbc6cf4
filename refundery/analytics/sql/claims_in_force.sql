SELECT family_number, documents, number AS current_number, cancelled,
    if(cancelled, 0, credito_valor_centavos) AS credit_cents
FROM in_force
