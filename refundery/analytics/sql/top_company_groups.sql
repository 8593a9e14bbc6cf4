WITH company_groups AS (
    SELECT tipo_credito, left(tax_id, 8) AS group_root, count(*) AS claims, count(DISTINCT tax_id) AS branches,
        sum(credito_valor_centavos)::BIGINT AS credit_cents
    FROM latest_silver
    WHERE tax_id IS NOT NULL AND tipo_credito IS NOT NULL AND credito_valor_centavos > 0 AND phase <> 'withdrawn'
    GROUP BY ALL
)
SELECT tipo_credito,
    row_number() OVER (PARTITION BY tipo_credito ORDER BY credit_cents DESC, group_root)::INT AS place_no,
    group_root, claims, branches, credit_cents,
    credit_cents / sum(credit_cents) OVER (PARTITION BY tipo_credito) AS share
FROM company_groups
QUALIFY place_no <= 10
