WITH names AS (
    SELECT unnest([
        'numero_perdcomp', 'tipo_documento', 'tipo_credito', 'situacao', 'descricao_situacao',
        'contribuinte_ni', 'contribuinte_nome', 'data_transmissao'
    ]) AS column_name
),
cells AS (
    SELECT record_id, column_name, value, count(value) OVER (PARTITION BY column_name, value) AS frequency
    FROM bronze_claims UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        numero_perdcomp, tipo_documento, tipo_credito, situacao, descricao_situacao,
        contribuinte_ni, contribuinte_nome, data_transmissao
    ))
)
SELECT column_name, count(record_id) AS row_count, count(record_id) - count(value) AS null_rows,
    count(*) FILTER (regexp_full_match(value, ' *')) AS blank_rows, count(DISTINCT value) AS distinct_values,
    min(length(value))::INT AS min_length, max(length(value))::INT AS max_length,
    first(value ORDER BY frequency DESC, value) AS top_value, coalesce(max(frequency), 0) AS top_rows
FROM names LEFT JOIN cells USING (column_name)
GROUP BY column_name
