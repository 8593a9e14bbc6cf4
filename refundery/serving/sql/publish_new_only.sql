WITH contents AS (
    SELECT * EXCLUDE (data_processamento, record_id), min(data_processamento) AS data_processamento
    FROM pending_gold
    GROUP BY ALL
)
SELECT * FROM contents AS new
WHERE NOT EXISTS (
    SELECT 1 FROM served_claims AS old
    WHERE old.numero_perdcomp = new.numero_perdcomp
        AND old.tipo_documento IS NOT DISTINCT FROM new.tipo_documento
        AND old.tipo_credito IS NOT DISTINCT FROM new.tipo_credito
        AND old.situacao IS NOT DISTINCT FROM new.situacao
        AND old.descricao_situacao IS NOT DISTINCT FROM new.descricao_situacao
        AND old.cnpj IS NOT DISTINCT FROM new.cnpj
        AND old.razao_social IS NOT DISTINCT FROM new.razao_social
        AND old.data_transmissao IS NOT DISTINCT FROM new.data_transmissao
)
