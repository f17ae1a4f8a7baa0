-- Export lines parsed into records; lines without five well-formed values flagged invalid.
WITH stripped AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS line FROM export_lines
),
split AS (
  SELECT file_name, line_no, string_split(line, ',') AS f
  FROM stripped WHERE line <> '' AND line <> 'state,gender,year,name,number'
),
checked AS (
  SELECT *, len(f) = 5
         AND (f[3] = 'null' OR (regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL))
         AND (f[5] = 'null' OR (regexp_full_match(f[5], '-?[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL)) AS valid
  FROM split
)
SELECT file_name, line_no,
       CASE WHEN valid AND f[1] <> 'null' THEN f[1] END AS state,
       CASE WHEN valid AND f[2] <> 'null' THEN f[2] END AS gender,
       CASE WHEN valid AND f[3] <> 'null' THEN CAST(f[3] AS BIGINT) END AS year,
       CASE WHEN valid AND f[4] <> 'null' THEN f[4] END AS name,
       CASE WHEN valid AND f[5] <> 'null' THEN CAST(f[5] AS BIGINT) END AS number,
       valid
FROM checked
