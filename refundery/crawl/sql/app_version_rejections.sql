WITH per_run AS (
    SELECT fetched_at::DATE AS fetch_day, versao_app, run_id, count(*) AS made, count(*) FILTER (status = 412) AS refused
    FROM call_log LEFT JOIN crawl_runs USING (run_id)
    GROUP BY ALL
)
SELECT fetch_day, versao_app, count(*) AS runs, sum(made)::BIGINT AS calls, sum(refused)::BIGINT AS refused_calls,
    refused_calls / calls AS refused_share, count(*) FILTER (refused / made > 0.5) AS blocked_runs
FROM per_run
GROUP BY fetch_day, versao_app
