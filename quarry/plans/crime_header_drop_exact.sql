-- DuckDB statement of the same result, over the input tables as views named after them.
SELECT src_file, line_no, line FROM crime_lines WHERE line <> 'ID,Case Number,Date,Block,IUCR,Primary Type,Description,Location Description,Arrest,Domestic,Beat,District,Ward,Community Area,FBI Code,X Coordinate,Y Coordinate,Year,Updated On,Latitude,Longitude,Location'
