SELECT record_id, 'no_number' AS reason, batch_date, numero_perdcomp AS raw_value
FROM typed_silver WHERE number IS NULL
UNION ALL
SELECT record_id, 'cnpj_lost', batch_date, contribuinte_ni
FROM typed_silver WHERE contribuinte_ni IS NOT NULL AND cnpj IS NULL
UNION ALL
SELECT record_id, 'date_lost', batch_date, data_transmissao
FROM typed_silver WHERE data_transmissao IS NOT NULL AND filed IS NULL
UNION ALL
SELECT record_id, 'date_in_future', batch_date, data_transmissao
FROM typed_silver WHERE filed > batch_date
