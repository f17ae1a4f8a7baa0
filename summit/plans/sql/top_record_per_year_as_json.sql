-- Year and the year's winner as a compact JSON object keeping nulls.
SELECT year, CAST(json_object('state', state, 'gender', gender, 'year', year, 'name', name, 'number', number) AS VARCHAR) AS json
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY year
    ORDER BY number DESC NULLS LAST, state DESC NULLS LAST, gender DESC NULLS LAST, name DESC NULLS LAST
  ) AS rn
  FROM name_counts
) ranked
WHERE rn = 1
