SELECT * EXCLUDE (is_source),
    CASE
        WHEN NOT is_source THEN 'kept'
        WHEN count(*) OVER (PARTITION BY numero_perdcomp) = 2 THEN 'updated'
        ELSE 'inserted'
    END AS merge_action
FROM (
    SELECT * EXCLUDE (phase), false AS is_source FROM current_claims
    UNION ALL
    SELECT *, true FROM latest_gold
)
QUALIFY row_number() OVER (PARTITION BY numero_perdcomp ORDER BY data_processamento DESC, is_source DESC) = 1
