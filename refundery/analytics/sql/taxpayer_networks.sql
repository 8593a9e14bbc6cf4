WITH RECURSIVE parties AS (
    SELECT DISTINCT tax_id AS filer, repeat('0', 14 - length(digits)) || digits AS holder
    FROM (SELECT tax_id, nullif(regexp_replace(credito_detentor_ni, '[^0-9]', '', 'g'), '') AS digits FROM typed_silver)
),
ids AS (
    SELECT tax_id, left(tax_id, 8) AS company
    FROM (SELECT filer AS tax_id FROM parties UNION SELECT holder FROM parties) WHERE tax_id IS NOT NULL
),
ties AS (
    SELECT left(filer, 8) AS company, left(holder, 8) AS other FROM parties
    UNION
    SELECT left(holder, 8), left(filer, 8) FROM parties
),
reach AS (
    SELECT company, min(tax_id) AS origin FROM ids GROUP BY company
    UNION
    SELECT other, origin FROM reach JOIN ties USING (company) WHERE origin < other
)
SELECT *, count(*) OVER (PARTITION BY network_id) AS network_size
FROM (SELECT tax_id, min(origin) AS network_id FROM ids JOIN reach USING (company) GROUP BY tax_id)
