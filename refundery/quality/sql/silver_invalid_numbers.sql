SELECT DISTINCT numero_perdcomp FROM bronze_claims
WHERE numero_perdcomp IS NULL OR regexp_full_match(numero_perdcomp, ' *|null')
