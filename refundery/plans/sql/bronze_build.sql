SELECT response_id, record_no, numero_perdcomp, tipo_documento, tipo_credito, situacao, descricao_situacao,
    contribuinte_ni, contribuinte_nome, data_transmissao,
    element ->> '$.numeroRetificado' AS numero_retificado,
    CASE WHEN json_type(element, '$.credito.valorCentavos') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(element ->> '$.credito.valorCentavos' AS BIGINT) END AS credito_valor_centavos,
    element ->> '$.credito.detentor.ni' AS credito_detentor_ni,
    from_json(element -> '$.debitos', '[{"receita": "VARCHAR", "centavos": "BIGINT"}]') AS debitos
FROM flat_records
