-- Each source's words and target in the mix, in DuckDB SQL, for tests to compare with.
-- The sources fill up in the order of their ceiling per unit of weight. Supposing that all before one
-- are full gives an amount per unit of weight for the rest, and the greatest such amount is the true one.
WITH sized AS (
    SELECT source, coalesce(sum(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+'))), 0)::BIGINT AS source_size
    FROM documents
    GROUP BY source
),
weighed AS (
    SELECT *, [5, 2, 1][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS weight FROM sized
),
levels AS (
    SELECT *,
        (sum(source_size) OVER () - coalesce(sum(3 * source_size) OVER earlier, 0))
            / (sum(weight) OVER () - coalesce(sum(weight) OVER earlier, 0)) AS level
    FROM weighed
    WINDOW earlier AS (ORDER BY source_size / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT source, source_size, least(3 * source_size, weight * max(level) OVER ()) AS target FROM levels
