SELECT source_file, line_no, string_split(line, ',') AS fields, CAST(len(string_split(line, ',')) AS INTEGER) AS n_fields
FROM ontime_lines
WHERE lower(trim(split_part(line, ',', 1))) <> 'year' AND trim(line) <> ''
