-- One record per (state, year): largest number, ties to the greatest gender then name.
SELECT state, gender, year, name, number
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY state, year
    ORDER BY number DESC NULLS LAST, gender DESC NULLS LAST, name DESC NULLS LAST
  ) AS rn
  FROM name_counts
) ranked
WHERE rn = 1
