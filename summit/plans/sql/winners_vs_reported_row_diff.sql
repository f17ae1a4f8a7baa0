-- Years where the computed winner and the reported row differ or only one exists.
WITH computed AS (
  SELECT state, gender, year, name, number
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY year
      ORDER BY number DESC NULLS LAST, state DESC NULLS LAST, gender DESC NULLS LAST, name DESC NULLS LAST
    ) AS rn
    FROM name_counts
  ) ranked
  WHERE rn = 1
)
SELECT coalesce(c.year, r.year) AS year,
       c.state AS computed_state, c.gender AS computed_gender, c.name AS computed_name, c.number AS computed_number,
       r.state AS reported_state, r.gender AS reported_gender, r.name AS reported_name, r.number AS reported_number
FROM (SELECT *, 1 AS present FROM computed) c
FULL OUTER JOIN (SELECT *, 1 AS present FROM reported_top_names) r ON c.year = r.year
WHERE c.present IS NULL OR r.present IS NULL
   OR c.state IS DISTINCT FROM r.state OR c.gender IS DISTINCT FROM r.gender OR c.year IS DISTINCT FROM r.year
   OR c.name IS DISTINCT FROM r.name OR c.number IS DISTINCT FROM r.number
