-- Years whose largest number is carried by two or more rows.
WITH maxima AS (SELECT year, max(number) AS top FROM name_counts GROUP BY year),
tops AS (
  SELECT n.* FROM name_counts n JOIN maxima m ON n.year IS NOT DISTINCT FROM m.year WHERE n.number = m.top
),
copies AS (SELECT state, gender, year, name, number, count(*) AS c FROM tops GROUP BY ALL)
SELECT year, max(number) AS max_number, CAST(sum(c) AS BIGINT) AS tied_rows, count(*) AS distinct_rows
FROM copies GROUP BY year HAVING sum(c) >= 2
