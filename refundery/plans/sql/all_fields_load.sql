WITH further AS (
    SELECT response_id, record_no, source_path, value ->> '$' AS field_value,
        lower(regexp_replace(
            regexp_replace(replace(source_path, '.', '_'), '(.)([A-Z][a-z]+)', '\1_\2', 'g'),
            '([a-z0-9])([A-Z])', '\1_\2', 'g'
        )) AS column_name
    FROM record_leaves
    WHERE source_path NOT IN (
        'numeroPerdcomp', 'tipoDocumento', 'tipoCredito', 'situacao', 'descricaoSituacao', 'contribuinte.ni',
        'contribuinte.nome', 'dataTransmissao', 'numeroRetificado', 'credito.valorCentavos', 'credito.detentor.ni',
        'debitos'
    )
)
SELECT response_id, record_no, column_name, field_value
FROM further
WHERE (SELECT count(DISTINCT source_path) = count(DISTINCT column_name) FROM further)
    AND NOT EXISTS (FROM further JOIN (DESCRIBE bronze_claims) USING (column_name))
