WITH names AS (
    SELECT DISTINCT trim(regexp_replace(upper(strip_accents(razao_social)), '[^A-Z0-9]+', ' ', 'g')) AS name
    FROM served_claims
),
trigrams AS (
    SELECT name, len(parts) AS size, unnest(parts) AS trigram
    FROM (
        SELECT name, list_distinct(list_transform(range(1, length(name) - 1), lambda i: substr(name, i, 3))) AS parts
        FROM names
    )
)
SELECT a.name AS name_a, b.name AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM trigrams AS a JOIN trigrams AS b ON a.trigram = b.trigram AND a.name < b.name
GROUP BY a.name, b.name, a.size, b.size
HAVING 9 * count(*) >= 4 * (a.size + b.size)
