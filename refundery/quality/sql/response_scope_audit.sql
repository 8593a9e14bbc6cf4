SELECT response_id, record_no, 'other_taxpayer' AS problem, tax_id,
    repeat('0', 14 - length(digits)) || digits AS found_value
FROM (SELECT *, regexp_replace(contribuinte_ni, '[^0-9]', '', 'g') AS digits FROM flat_records)
WHERE digits <> '' AND found_value <> tax_id
UNION ALL
SELECT response_id, record_no, 'outside_window', tax_id, filed::VARCHAR
FROM typed_records JOIN logged_runs USING (run_id)
WHERE filed < data_inicial OR filed > data_final
