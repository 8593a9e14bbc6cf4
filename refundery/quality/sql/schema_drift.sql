WITH record_days AS (SELECT fetched_at::DATE AS day FROM body_elements WHERE json_type(element) = 'OBJECT'),
fields AS (
    SELECT source_path,
        CASE json_type(value)
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array' ELSE 'number'
        END AS json_type,
        count(DISTINCT (response_id, record_no)) AS records,
        min(fetched_at)::DATE AS first_day, max(fetched_at)::DATE AS last_day
    FROM record_leaves
    GROUP BY ALL
)
SELECT *, first_day > (SELECT min(day) FROM record_days) AS appeared,
    last_day < (SELECT max(day) FROM record_days) AS vanished, count(*) OVER (PARTITION BY source_path) > 1 AS mixed
FROM fields
