SELECT run_id, landed_rows, calls, count(record_no) AS bronze_rows, count(record_no) - count(number) AS dropped_rows,
    count(number) AS gold_rows, count(DISTINCT number) AS claims
FROM (SELECT run_id, count(*) AS landed_rows, count(DISTINCT response_id) AS calls FROM responses GROUP BY run_id)
LEFT JOIN typed_records USING (run_id)
GROUP BY ALL
