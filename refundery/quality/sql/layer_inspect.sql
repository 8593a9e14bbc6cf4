WITH layers AS (
    SELECT 'silver' AS layer_name, (SELECT count(*) FROM bronze_claims) AS row_count, [
        'record_id bigint', 'batch_date date', 'numero_perdcomp string', 'tipo_documento string',
        'tipo_credito string', 'situacao string', 'descricao_situacao string', 'contribuinte_ni string',
        'contribuinte_nome string', 'data_transmissao string', 'numero_retificado string',
        'credito_valor_centavos bigint', 'credito_detentor_ni string',
        'debitos array<struct<receita:string,centavos:bigint>>'
    ] AS fields
    UNION ALL
    SELECT 'gold', (SELECT count(*) FROM served_claims), [
        'numero_perdcomp string', 'tipo_documento string', 'tipo_credito string', 'situacao string',
        'descricao_situacao string', 'cnpj bigint', 'razao_social string', 'data_transmissao date',
        'data_processamento date'
    ]
)
SELECT layer_name, column_no, split_part(field, ' ', 1) AS column_name, split_part(field, ' ', 2) AS column_type, row_count
FROM (SELECT *, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS field FROM layers)
