-- DuckDB statement of the same result, over the input tables as views named after them.
WITH -- Record lines: not the header, exactly 22 CSV fields; f holds the unquoted fields (1-based).
rec AS (
  SELECT src_file, line_no, line,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1),
                        lambda x: CASE WHEN starts_with(x, '"') THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS f
  FROM crime_lines
  WHERE line <> 'ID,Case Number,Date,Block,IUCR,Primary Type,Description,Location Description,Arrest,Domestic,Beat,District,Ward,Community Area,FBI Code,X Coordinate,Y Coordinate,Year,Updated On,Latitude,Longitude,Location'
    AND regexp_full_match(line, '(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*)){21}')
),
dated AS (
  SELECT *, try_strptime(f[3], '%m/%d/%Y %I:%M:%S %p') AS ts, try_strptime(f[19], '%m/%d/%Y %I:%M:%S %p') AS uts
  FROM rec
  WHERE regexp_full_match(f[3], '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M')
    AND regexp_full_match(f[19], '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M')
    AND try_strptime(f[3], '%m/%d/%Y %I:%M:%S %p') IS NOT NULL AND try_strptime(f[19], '%m/%d/%Y %I:%M:%S %p') IS NOT NULL
)
SELECT src_file, line_no, CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS id, nullif(f[2], '') AS case_number, ts AS date, nullif(f[4], '') AS block, nullif(f[5], '') AS iucr,
       nullif(f[6], '') AS primary_type, nullif(f[7], '') AS description, nullif(f[8], '') AS location_description,
       CASE f[9] WHEN 'true' THEN true WHEN 'false' THEN false END AS arrest,
       CASE f[10] WHEN 'true' THEN true WHEN 'false' THEN false END AS domestic,
       nullif(f[11], '') AS beat, nullif(f[12], '') AS district, CASE WHEN regexp_full_match(f[13], '[+-]?[0-9]+') THEN TRY_CAST(f[13] AS INTEGER) END AS ward, CASE WHEN regexp_full_match(f[14], '[+-]?[0-9]+') THEN TRY_CAST(f[14] AS INTEGER) END AS community_area,
       nullif(f[15], '') AS fbi_code, CASE WHEN regexp_full_match(f[16], '[+-]?[0-9]+') THEN TRY_CAST(f[16] AS BIGINT) END AS x_coordinate, CASE WHEN regexp_full_match(f[17], '[+-]?[0-9]+') THEN TRY_CAST(f[17] AS BIGINT) END AS y_coordinate,
       CASE WHEN regexp_full_match(f[18], '[+-]?[0-9]+') THEN TRY_CAST(f[18] AS INTEGER) END AS year, uts AS updated_on, TRY_CAST(nullif(f[20], '') AS DOUBLE) AS latitude,
       TRY_CAST(nullif(f[21], '') AS DOUBLE) AS longitude, nullif(f[22], '') AS location
FROM dated
WHERE CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END IS NOT NULL
