SELECT run_id,
    coalesce(list(tax_id ORDER BY fetched_at, response_id) FILTER (detail = 'with_data'), []) AS cnpjs_com_dados,
    coalesce(list(tax_id ORDER BY fetched_at, response_id) FILTER (detail <> 'with_data'), []) AS cnpjs_sem_dados
FROM call_log
GROUP BY run_id
