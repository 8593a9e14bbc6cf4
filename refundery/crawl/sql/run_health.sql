SELECT run_id,
    (SELECT count(*) FROM call_log WHERE run_id = run.run_id) AS calls,
    (SELECT count(*) FROM call_log WHERE run_id = run.run_id AND failed) AS failed_calls,
    (SELECT count(*) FROM listed WHERE file_name = run.file_name) AS listed_ids,
    (
        SELECT count(*) FROM listed
        WHERE file_name = run.file_name AND tax_id NOT IN (SELECT tax_id FROM responses WHERE run_id = run.run_id)
    ) AS unreached_ids,
    (SELECT avg(failed::INT) FROM call_log WHERE run_id = run.run_id) AS failed_share,
    floor(((SELECT epoch_us(max(fetched_at)) FROM responses WHERE run_id = run.run_id) - epoch_us(started_at))
        / 1000000)::BIGINT AS duration_seconds
FROM crawl_runs AS run
