WITH counted AS (
    SELECT batch_date, unnest(['numero_perdcomp', 'contribuinte_ni', 'data_transmissao']) AS check_name,
        row_count, row_count - unnest(readable) AS bad_rows
    FROM (
        SELECT batch_date, count(*) AS row_count, [count(number), count(cnpj), count(filed)] AS readable
        FROM typed_silver GROUP BY batch_date
    )
)
SELECT *, bad_rows / row_count AS bad_share, median(bad_rows / row_count) OVER (PARTITION BY check_name) AS usual_share,
    round(bad_share - usual_share, 9) <= 0.1 AS passed
FROM counted
