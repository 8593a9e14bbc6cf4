SELECT * FROM bronze_claims
