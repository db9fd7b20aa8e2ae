WITH {_versions},
states AS (
  SELECT id, uts, f[6] AS primary_type, CASE f[9] WHEN 'true' THEN true WHEN 'false' THEN false END AS arrest
  FROM versions
  WHERE uts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, uts ORDER BY src_file DESC, line_no DESC) = 1
),
starts AS (
  SELECT *
  FROM states
  WINDOW w AS (PARTITION BY id ORDER BY uts)
  QUALIFY row_number() OVER w = 1
    OR primary_type <> lag(primary_type) OVER w OR arrest IS DISTINCT FROM lag(arrest) OVER w
)
SELECT id, primary_type, arrest, uts AS valid_from, lead(uts) OVER (PARTITION BY id ORDER BY uts) AS valid_to
FROM starts
