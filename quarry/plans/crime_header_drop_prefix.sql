-- DuckDB statement of the same result, over the input tables as views named after them.
SELECT src_file, line_no, line FROM crime_lines WHERE NOT starts_with(line, 'ID')
