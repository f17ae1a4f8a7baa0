-- One record per year ranked by the low 32 bits of number read as a signed int.
SELECT state, gender, year, name, number
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY year
    ORDER BY CASE WHEN (number & 4294967295) >= 2147483648 THEN (number & 4294967295) - 4294967296
                  ELSE number & 4294967295 END DESC NULLS LAST,
             number DESC NULLS LAST, state DESC NULLS LAST, gender DESC NULLS LAST, name DESC NULLS LAST
  ) AS rn
  FROM name_counts
) ranked
WHERE rn = 1
