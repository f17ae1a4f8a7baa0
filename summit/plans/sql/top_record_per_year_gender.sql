-- One record per (year, gender): largest number, ties to the greatest state then name.
SELECT state, gender, year, name, number
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY year, gender
    ORDER BY number DESC NULLS LAST, state DESC NULLS LAST, name DESC NULLS LAST
  ) AS rn
  FROM name_counts
) ranked
WHERE rn = 1
