SELECT number AS numero_perdcomp, lag(number) OVER same_credit AS earlier_number, cnpj, credito_valor_centavos,
    (filed - lag(filed) OVER same_credit)::INT AS days_apart
FROM latest_silver
WHERE cnpj IS NOT NULL AND filed IS NOT NULL AND tipo_credito IS NOT NULL AND credito_valor_centavos > 0
    AND parent IS NULL
WINDOW same_credit AS (PARTITION BY cnpj, tipo_credito, credito_valor_centavos ORDER BY filed, number)
QUALIFY days_apart <= 30
