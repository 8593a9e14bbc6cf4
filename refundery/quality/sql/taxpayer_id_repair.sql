WITH named AS (
    SELECT numero_perdcomp, cnpj,
        nullif(trim(regexp_replace(upper(strip_accents(razao_social)), '[^A-Z0-9]+', ' ', 'g')), '') AS name
    FROM served_claims
),
by_claim AS (
    SELECT numero_perdcomp, cnpj AS claim_cnpj FROM named WHERE cnpj IS NOT NULL GROUP BY numero_perdcomp, cnpj
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY numero_perdcomp)
),
by_name AS (
    SELECT name, cnpj AS name_cnpj FROM named WHERE cnpj IS NOT NULL GROUP BY name, cnpj
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY name)
)
SELECT numero_perdcomp, name, count(*) AS lost_rows, coalesce(claim_cnpj, name_cnpj) AS cnpj,
    CASE WHEN claim_cnpj IS NOT NULL THEN 'same_claim' WHEN name_cnpj IS NOT NULL THEN 'same_name' END AS evidence
FROM named LEFT JOIN by_claim USING (numero_perdcomp) LEFT JOIN by_name USING (name)
WHERE named.cnpj IS NULL
GROUP BY numero_perdcomp, name, claim_cnpj, name_cnpj
