SELECT * FROM served_claims
WHERE cnpj IS NULL OR cnpj IN (SELECT try_cast(tax_id AS BIGINT) FROM listed)
