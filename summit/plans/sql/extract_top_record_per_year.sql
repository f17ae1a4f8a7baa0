-- One whole record per year of the extract.
SELECT state, gender, year, name, number
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY year
    ORDER BY number DESC NULLS LAST, state DESC NULLS LAST, gender DESC NULLS LAST, name DESC NULLS LAST
  ) AS rn
  FROM name_counts_extract
) ranked
WHERE rn = 1
