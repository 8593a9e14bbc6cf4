WITH numbered AS (
    SELECT *, row_number() OVER (
        ORDER BY data_processamento DESC, numero_perdcomp, tipo_documento NULLS FIRST, tipo_credito NULLS FIRST,
            situacao NULLS FIRST, descricao_situacao NULLS FIRST, cnpj NULLS FIRST, razao_social NULLS FIRST,
            data_transmissao NULLS FIRST
    )::INT AS row_no
    FROM served_claims
)
SELECT row_no,
    regexp_replace(numero_perdcomp, '(?s)^(.{17}).{4,}', '\1...') AS numero_perdcomp,
    regexp_replace(tipo_documento, '(?s)^(.{17}).{4,}', '\1...') AS tipo_documento,
    regexp_replace(tipo_credito, '(?s)^(.{17}).{4,}', '\1...') AS tipo_credito,
    regexp_replace(situacao, '(?s)^(.{17}).{4,}', '\1...') AS situacao,
    regexp_replace(descricao_situacao, '(?s)^(.{17}).{4,}', '\1...') AS descricao_situacao,
    cnpj,
    regexp_replace(razao_social, '(?s)^(.{17}).{4,}', '\1...') AS razao_social,
    data_transmissao,
    data_processamento
FROM numbered
WHERE row_no <= 20
