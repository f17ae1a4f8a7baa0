-- Every record carrying its year's largest non-null number; all records of an all-null year.
WITH maxima AS (SELECT year, max(number) AS top FROM name_counts GROUP BY year)
SELECT n.state, n.gender, n.year, n.name, n.number
FROM name_counts n JOIN maxima m ON n.year IS NOT DISTINCT FROM m.year
WHERE n.number = m.top OR m.top IS NULL
