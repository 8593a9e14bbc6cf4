SELECT chain_name, number AS numero_perdcomp, tipo_documento, tipo_credito, situacao, descricao_situacao, cnpj,
    contribuinte_nome AS razao_social, filed AS data_transmissao,
    max(fetched_at::DATE) OVER (PARTITION BY chain_name) AS data_processamento
FROM (
    SELECT 'default' AS chain_name, * FROM typed_records
    UNION ALL
    SELECT 'named', * FROM typed_records WHERE run_id IN (SELECT run_id FROM crawl_runs WHERE run_type = 'full')
)
QUALIFY number IS NOT NULL
