SELECT source_file, line_no, line AS value FROM ontime_lines
