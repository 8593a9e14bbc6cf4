WITH
id_lines AS (
    SELECT file_name, regexp_replace(line, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS raw_id
    FROM (SELECT file_name, unnest(string_split(content, chr(10))) AS line FROM id_files)
    WHERE raw_id <> ''
),
listed AS (
    SELECT file_name, repeat('0', 14 - length(digits)) || digits AS tax_id, count(*) AS listings
    FROM (SELECT file_name, regexp_replace(raw_id, '[^0-9]', '', 'g') AS digits FROM id_lines)
    GROUP BY ALL
),
logged_runs AS (
    SELECT * REPLACE (coalesce(data_final, batch_date) AS data_final) FROM crawl_runs
),
-- Each response once, with what happened to its call.
call_log AS (
    SELECT *,
        CASE WHEN status < 400 AND json_valid(body) THEN json(body) END AS document,
        CASE
            WHEN status IS NULL THEN 'transport_error'
            WHEN status = 412 THEN 'precondition_failed'
            WHEN status >= 400 THEN 'http_error'
            WHEN document IS NULL THEN 'not_json'
            WHEN document::VARCHAR IN ('[]', '{}', '""', 'null', 'false')
                OR try_cast(document::VARCHAR AS DOUBLE) = 0 THEN 'empty'
            ELSE 'with_data'
        END AS detail,
        detail NOT IN ('empty', 'with_data') AS failed
    FROM (SELECT DISTINCT * FROM responses)
),
body_elements AS (
    SELECT response_id, run_id, tax_id, fetched_at,
        generate_subscripts(items, 1)::INT AS record_no, unnest(items) AS element
    FROM (
        SELECT *, CASE json_type(document)
            WHEN 'OBJECT' THEN [document] WHEN 'ARRAY' THEN json_extract(document, '$[*]') END AS items
        FROM call_log
    )
),
flat_records AS (
    SELECT *,
        element ->> '$.numeroPerdcomp' AS numero_perdcomp,
        element ->> '$.tipoDocumento' AS tipo_documento,
        element ->> '$.tipoCredito' AS tipo_credito,
        element ->> '$.situacao' AS situacao,
        element ->> '$.descricaoSituacao' AS descricao_situacao,
        element ->> '$.contribuinte.ni' AS contribuinte_ni,
        element ->> '$.contribuinte.nome' AS contribuinte_nome,
        element ->> '$.dataTransmissao' AS data_transmissao
    FROM body_elements
    WHERE coalesce(json_type(element), 'NULL') IN ('OBJECT', 'NULL')
),
-- Records of responses, and those of bronze_claims, with the values that gold reads from them.
typed_records AS (
    SELECT *,
        nullif(regexp_replace(numero_perdcomp, '[^0-9]', '', 'g'), '') AS number,
        try_cast(regexp_extract(contribuinte_ni, '^[\t-\r ]*([+-]?\d+)[\t-\r ]*$', 1) AS BIGINT) AS cnpj,
        regexp_extract(data_transmissao, '(?s)^[\t-\r ]*(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[T ].*)?)?)?[\t-\r ]*$',
            ['y', 'm', 'd']) AS ymd,
        try_cast(nullif(ymd['y'], '0000') || '-' || coalesce(nullif(ymd['m'], ''), '1')
            || '-' || coalesce(nullif(ymd['d'], ''), '1') AS DATE) AS filed
    FROM flat_records
),
typed_silver AS (
    SELECT *,
        nullif(regexp_replace(numero_perdcomp, '[^0-9]', '', 'g'), '') AS number,
        try_cast(regexp_extract(contribuinte_ni, '^[\t-\r ]*([+-]?\d+)[\t-\r ]*$', 1) AS BIGINT) AS cnpj,
        regexp_extract(data_transmissao, '(?s)^[\t-\r ]*(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[T ].*)?)?)?[\t-\r ]*$',
            ['y', 'm', 'd']) AS ymd,
        try_cast(nullif(ymd['y'], '0000') || '-' || coalesce(nullif(ymd['m'], ''), '1')
            || '-' || coalesce(nullif(ymd['d'], ''), '1') AS DATE) AS filed,
        nullif(regexp_replace(numero_retificado, '[^0-9]', '', 'g'), '') AS parent,
        nullif(regexp_replace(contribuinte_ni, '[^0-9]', '', 'g'), '') AS id_digits,
        repeat('0', 14 - length(id_digits)) || id_digits AS tax_id
    FROM bronze_claims
),
crawled_gold AS (
    SELECT number AS numero_perdcomp, tipo_documento, tipo_credito, situacao, descricao_situacao, cnpj,
        contribuinte_nome AS razao_social, filed AS data_transmissao, batch_date AS data_processamento,
        run_id, tax_id
    FROM typed_records JOIN crawl_runs USING (run_id)
    WHERE number IS NOT NULL
),
pending_gold AS (
    SELECT number AS numero_perdcomp, tipo_documento, tipo_credito, situacao, descricao_situacao, cnpj,
        contribuinte_nome AS razao_social, filed AS data_transmissao, batch_date AS data_processamento, record_id
    FROM typed_silver
    WHERE number IS NOT NULL
),
built_gold AS (
    SELECT * EXCLUDE (record_id) REPLACE ((SELECT max(batch_date) FROM bronze_claims) AS data_processamento)
    FROM pending_gold
),
-- The one row that counts for each claim.
latest_silver AS (
    SELECT * REPLACE (coalesce(phase, 'unknown') AS phase)
    FROM typed_silver LEFT JOIN status_codes USING (situacao)
    WHERE number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY number ORDER BY batch_date DESC, record_id DESC) = 1
),
-- The document filed last in each family of a filing with its amendments and cancellations.
in_force AS (
    WITH RECURSIVE links AS (
        SELECT number, parent AS other FROM latest_silver UNION SELECT parent, number FROM latest_silver
    ),
    reach AS (
        SELECT number, number AS origin FROM latest_silver
        UNION
        SELECT other, origin FROM reach JOIN links USING (number)
    )
    SELECT *, count(*) OVER (PARTITION BY family_number) AS documents,
        tipo_documento IS NOT DISTINCT FROM 'Pedido de Cancelamento' AS cancelled
    FROM latest_silver JOIN (SELECT number, min(origin) AS family_number FROM reach GROUP BY number) USING (number)
    QUALIFY row_number() OVER (PARTITION BY family_number ORDER BY filed DESC NULLS LAST, number DESC) = 1
),
latest_gold AS (
    SELECT * EXCLUDE (record_id) FROM pending_gold
    QUALIFY row_number() OVER (PARTITION BY numero_perdcomp ORDER BY data_processamento DESC, record_id DESC) = 1
),
phased_rows AS (
    SELECT served_claims.*, coalesce(phase, 'unknown') AS phase
    FROM served_claims LEFT JOIN status_codes USING (situacao)
),
current_claims AS (
    SELECT * FROM phased_rows
    QUALIFY row_number() OVER (
        PARTITION BY numero_perdcomp
        ORDER BY data_processamento DESC, tipo_documento DESC NULLS LAST, tipo_credito DESC NULLS LAST,
            situacao DESC NULLS LAST, descricao_situacao DESC NULLS LAST, cnpj DESC NULLS LAST,
            razao_social DESC NULLS LAST, data_transmissao DESC NULLS LAST
    ) = 1
),
-- Every non-null, non-object value of every record, under its dotted path.
record_leaves AS (
    WITH RECURSIVE walk AS (
        SELECT response_id, record_no, fetched_at, NULL::VARCHAR AS source_path, element AS value
        FROM body_elements
        UNION ALL
        SELECT response_id, record_no, fetched_at, concat_ws('.', source_path, member.key), member.value
        FROM (
            SELECT *, unnest(map_entries(try_cast(value AS MAP(VARCHAR, JSON)))) AS member
            FROM walk WHERE json_type(value) = 'OBJECT'
        )
    )
    SELECT * FROM walk WHERE source_path IS NOT NULL AND json_type(value) NOT IN ('OBJECT', 'NULL')
)
