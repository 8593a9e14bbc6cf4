WITH judged AS (
    SELECT *, bool_or(NOT failed) OVER (
        PARTITION BY tax_id, data_inicial, data_final ORDER BY fetched_at, response_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS answered_before
    FROM call_log JOIN logged_runs USING (run_id)
)
SELECT run_type, batch_date, count(*) AS calls, count(DISTINCT tax_id) AS tax_ids,
    count(*) FILTER (answered_before) AS redundant,
    sum(if(answered_before, coalesce(elapsed_ms, 0)::BIGINT + 2000, 0))::BIGINT AS wasted_ms
FROM judged
GROUP BY ALL
