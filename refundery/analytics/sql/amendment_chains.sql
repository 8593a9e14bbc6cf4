WITH RECURSIVE links AS (SELECT number, parent FROM latest_silver),
descent AS (
    SELECT number, number AS root_number, 0 AS hops, if(parent IS NULL, 'complete', 'broken') AS chain_state
    FROM links WHERE parent IS NULL OR parent NOT IN (SELECT number FROM links)
    UNION ALL
    SELECT links.number, root_number, hops + 1, chain_state FROM descent JOIN links ON links.parent = descent.number
)
SELECT number AS numero_perdcomp, root_number, hops, coalesce(chain_state, 'loop') AS chain_state
FROM links LEFT JOIN descent USING (number)
