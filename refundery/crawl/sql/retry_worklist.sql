SELECT tax_id, data_inicial, data_final, count(*) AS calls,
    last(status ORDER BY fetched_at, response_id) AS last_status, max(fetched_at) AS last_fetched_at
FROM call_log JOIN logged_runs USING (run_id)
GROUP BY ALL
HAVING bool_and(failed)
