SELECT file_name, upper(file_name) AS provider, raw_id FROM id_lines
