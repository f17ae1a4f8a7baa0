-- Non-null years carried by more than one reported row, with their row and distinct-row counts.
SELECT year, CAST(sum(c) AS BIGINT) AS "rows", count(*) AS distinct_rows
FROM (SELECT state, gender, year, name, number, count(*) AS c FROM reported_top_names WHERE year IS NOT NULL GROUP BY ALL) t
GROUP BY year HAVING sum(c) > 1
