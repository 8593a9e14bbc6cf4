SELECT * FROM (
    SELECT numero_perdcomp,
        unnest(['tipo_documento', 'tipo_credito', 'situacao', 'descricao_situacao',
            'cnpj', 'razao_social', 'data_transmissao']) AS column_name,
        unnest([old.tipo_documento, old.tipo_credito, old.situacao, old.descricao_situacao,
            old.cnpj::VARCHAR, old.razao_social, old.data_transmissao::VARCHAR]) AS old_value,
        unnest([new.tipo_documento, new.tipo_credito, new.situacao, new.descricao_situacao,
            new.cnpj::VARCHAR, new.razao_social, new.data_transmissao::VARCHAR]) AS new_value
    FROM current_claims AS old JOIN latest_gold AS new USING (numero_perdcomp)
)
WHERE old_value IS DISTINCT FROM new_value
