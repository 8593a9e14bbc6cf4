WITH ids AS (
    SELECT file_name, tax_id, count(*) OVER (PARTITION BY file_name) AS size
    FROM listed WHERE tax_id <> repeat('0', 14)
)
SELECT a.file_name AS file_a, b.file_name AS file_b, count(*) AS shared_ids,
    a.size + b.size - count(*) AS union_ids, shared_ids / union_ids AS similarity
FROM ids AS a JOIN ids AS b ON a.tax_id = b.tax_id AND a.file_name < b.file_name
GROUP BY a.file_name, b.file_name, a.size, b.size
HAVING 2 * shared_ids >= union_ids
