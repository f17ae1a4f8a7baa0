-- Distinct rows only in the valid exported lines or only in the reported table.
WITH stripped AS (
  SELECT regexp_replace(line, '\r$', '') AS line FROM export_lines
),
split AS (
  SELECT string_split(line, ',') AS f FROM stripped WHERE line <> '' AND line <> 'state,gender,year,name,number'
),
valid AS (
  SELECT CASE WHEN f[1] <> 'null' THEN f[1] END AS state,
         CASE WHEN f[2] <> 'null' THEN f[2] END AS gender,
         CASE WHEN f[3] <> 'null' THEN CAST(f[3] AS BIGINT) END AS year,
         CASE WHEN f[4] <> 'null' THEN f[4] END AS name,
         CASE WHEN f[5] <> 'null' THEN CAST(f[5] AS BIGINT) END AS number
  FROM split
  WHERE len(f) = 5
    AND (f[3] = 'null' OR (regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL))
    AND (f[5] = 'null' OR (regexp_full_match(f[5], '-?[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL))
)
SELECT *, 'export' AS side FROM (SELECT * FROM valid EXCEPT SELECT * FROM reported_top_names) x
UNION ALL
SELECT *, 'reported' AS side FROM (SELECT * FROM reported_top_names EXCEPT SELECT * FROM valid) r
