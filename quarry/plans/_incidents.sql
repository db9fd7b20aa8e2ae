-- The newest version of every incident, with whole-number coordinates where it has them.
incidents AS (
  SELECT id, ts AS date, f[6] AS primary_type,
         CASE WHEN regexp_full_match(f[16], '[+-]?[0-9]+') THEN TRY_CAST(f[16] AS BIGINT) END AS x,
         CASE WHEN regexp_full_match(f[17], '[+-]?[0-9]+') THEN TRY_CAST(f[17] AS BIGINT) END AS y
  FROM versions
  WHERE ts IS NOT NULL AND uts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY uts DESC, src_file DESC, line_no DESC) = 1
)
