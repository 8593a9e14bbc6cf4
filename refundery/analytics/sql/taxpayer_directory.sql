WITH uses AS (
    SELECT cnpj, ltrim(cnpj::VARCHAR, '-') AS digits, nullif(trim(razao_social, ' '), '') AS name,
        data_processamento AS day, count(*) AS times
    FROM served_claims WHERE cnpj IS NOT NULL GROUP BY ALL
)
SELECT cnpj, repeat('0', 14 - length(digits)) || digits AS tax_id,
    first(name ORDER BY day DESC, times DESC, name) FILTER (name IS NOT NULL) AS current_name,
    count(DISTINCT name) AS spellings, min(day) AS first_seen, max(day) AS last_seen
FROM uses
GROUP BY cnpj, digits
