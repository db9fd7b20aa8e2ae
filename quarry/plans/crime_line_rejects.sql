-- DuckDB statement of the same result, over the input tables as views named after them.
WITH l AS (
  SELECT src_file, line_no, line, regexp_full_match(line, '(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*)){21}') AS ok
  FROM crime_lines WHERE line <> 'ID,Case Number,Date,Block,IUCR,Primary Type,Description,Location Description,Arrest,Domestic,Beat,District,Ward,Community Area,FBI Code,X Coordinate,Y Coordinate,Year,Updated On,Latitude,Longitude,Location'
),
p AS (
  SELECT *, list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1),
                           lambda x: CASE WHEN starts_with(x, '"') THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS f
  FROM l
),
r AS (
  SELECT src_file, line_no, line,
         CASE WHEN line = '' THEN 'empty'
              WHEN NOT ok THEN 'fields'
              WHEN (CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END) IS NULL
                OR NOT regexp_full_match(f[3], '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M')
                OR NOT regexp_full_match(f[19], '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M')
                OR try_strptime(f[3], '%m/%d/%Y %I:%M:%S %p') IS NULL OR try_strptime(f[19], '%m/%d/%Y %I:%M:%S %p') IS NULL THEN 'value'
         END AS reason
  FROM p
)
SELECT * FROM r WHERE reason IS NOT NULL
