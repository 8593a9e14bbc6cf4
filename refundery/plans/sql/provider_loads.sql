SELECT file_name, upper(file_name) AS provider, count(DISTINCT run_id) AS runs, count(numero_perdcomp) AS gold_rows,
    count(DISTINCT numero_perdcomp) AS claims, count(DISTINCT cnpj) AS taxpayers
FROM id_files LEFT JOIN crawl_runs USING (file_name) LEFT JOIN crawled_gold USING (run_id)
GROUP BY file_name
