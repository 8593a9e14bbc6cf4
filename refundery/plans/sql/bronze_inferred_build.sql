WITH paths AS (
    SELECT source_path,
        lower(regexp_replace(
            regexp_replace(replace(source_path, '.', '_'), '(.)([A-Z][a-z]+)', '\1_\2', 'g'),
            '([a-z0-9])([A-Z])', '\1_\2', 'g'
        )) AS column_name,
        count(DISTINCT (response_id, record_no)) AS filled_rows
    FROM record_leaves
    GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY column_name) > 1 AS collides FROM paths
