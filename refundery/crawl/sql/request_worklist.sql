WITH next_batch AS (
    SELECT min(day) AS day
    FROM (
        SELECT last_batch + unnest([1, 2]) AS day
        FROM (SELECT max(batch_date) AS last_batch FROM crawl_runs WHERE run_type = 'scheduled')
    )
    WHERE dayofmonth(day) % 2 = 1
)
SELECT tax_id, sum(listings)::BIGINT AS listings, count(*) AS files,
    (SELECT (day - 2)::VARCHAR FROM next_batch) AS data_inicial, (SELECT day::VARCHAR FROM next_batch) AS data_final
FROM listed
GROUP BY tax_id
