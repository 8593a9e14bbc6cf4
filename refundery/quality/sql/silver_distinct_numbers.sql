SELECT DISTINCT numero_perdcomp FROM bronze_claims
