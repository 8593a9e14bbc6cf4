WITH remainders AS (
    SELECT *,
        list_sum(list_transform([5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2], lambda w, i: w * tax_id[i]::INT)) % 11 AS r13,
        list_sum(list_transform([6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2], lambda w, i: w * tax_id[i]::INT)) % 11 AS r14
    FROM listed
)
SELECT file_name, tax_id, listings,
    CASE
        WHEN length(tax_id) > 14 THEN 'too_long'
        WHEN replace(tax_id, tax_id[1], '') = '' THEN 'placeholder'
        WHEN tax_id[13]::INT <> if(r13 < 2, 0, 11 - r13) OR tax_id[14]::INT <> if(r14 < 2, 0, 11 - r14)
            THEN 'bad_check_digits'
        ELSE 'valid'
    END AS verdict
FROM remainders
