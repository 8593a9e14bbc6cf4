SELECT number AS numero_perdcomp, count(*) AS row_count, count(DISTINCT typed_silver.numero_perdcomp) AS spellings,
    count(DISTINCT cnpj) AS taxpayers, count(DISTINCT filed) AS filing_dates
FROM typed_silver
WHERE number IS NOT NULL
GROUP BY number
HAVING taxpayers > 1 OR filing_dates > 1
