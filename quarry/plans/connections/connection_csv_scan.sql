SELECT capture_file, line_no, CAST(len(string_split(line, ',')) AS INTEGER) AS n_fields,
       string_split(line, ',') AS fields
FROM conn_lines
