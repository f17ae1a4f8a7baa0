-- Records below their own year's maximum that equal another year's maximum.
WITH maxima AS (SELECT year, max(number) AS top FROM name_counts GROUP BY year)
SELECT n.state, n.gender, n.year, n.name, n.number
FROM name_counts n JOIN maxima m ON n.year IS NOT DISTINCT FROM m.year
WHERE n.number IS NOT NULL AND n.number < m.top
  AND n.number IN (SELECT top FROM maxima WHERE top IS NOT NULL)
