WITH counts AS (
    SELECT state, gender, year, name, max(number) AS number
    FROM name_counts
    WHERE gender IS NOT NULL AND year IS NOT NULL AND name IS NOT NULL AND number >= 1
    GROUP BY ALL
),
years AS (
    SELECT a.gender, a.name, a.year,
        sum(a.number) OVER (PARTITION BY a.gender, a.name ORDER BY a.year) AS so_far,
        sum(a.number) OVER (PARTITION BY a.gender, a.name) AS births
    FROM counts a
)
SELECT gender, name, max(births)::BIGINT AS births,
    min(year) FILTER (so_far * 4 >= births) AS quarter_year,
    min(year) FILTER (so_far * 2 >= births) AS median_year,
    min(year) FILTER (so_far * 4 >= births * 3) AS three_quarter_year
FROM years
GROUP BY gender, name
