SELECT file_name, count(DISTINCT tax_id) AS listed_ids,
    count(DISTINCT tax_id) FILTER (cnpj IS NOT NULL) AS ids_with_claims, count(DISTINCT numero_perdcomp) AS claims,
    count(DISTINCT numero_perdcomp) FILTER (phase = 'open') AS open_claims, max(data_processamento) AS last_loaded
FROM id_files LEFT JOIN listed USING (file_name) LEFT JOIN current_claims ON cnpj = try_cast(tax_id AS BIGINT)
GROUP BY file_name
