SELECT word, src_file, list_sort(list(DISTINCT line_no)) AS lines
FROM (SELECT src_file, line_no, lower(unnest(regexp_extract_all(line, '[\p{L}\p{M}\p{Nd}]+'))) AS word FROM text_lines)
GROUP BY word, src_file
