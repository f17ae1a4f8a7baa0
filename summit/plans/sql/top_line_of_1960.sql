-- The rendered line of the 1960 winner.
SELECT concat_ws(',', coalesce(state, 'null'), coalesce(gender, 'null'), coalesce(CAST(year AS VARCHAR), 'null'),
                 coalesce(name, 'null'), coalesce(CAST(number AS VARCHAR), 'null')) AS line
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY year
    ORDER BY number DESC NULLS LAST, state DESC NULLS LAST, gender DESC NULLS LAST, name DESC NULLS LAST
  ) AS rn
  FROM name_counts
) ranked
WHERE rn = 1 AND year = 1960
