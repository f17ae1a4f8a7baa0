WITH totals AS (
    SELECT year, gender, name, sum(number)::BIGINT AS total
    FROM (
        SELECT state, gender, year, name, max(number) AS number
        FROM name_counts
        WHERE gender IS NOT NULL AND year IS NOT NULL AND name IS NOT NULL AND number IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT year, gender, name,
    rank() OVER (PARTITION BY year, gender ORDER BY total DESC) AS rank,
    total,
    total / nullif(sum(total) OVER (PARTITION BY year, gender), 0)::DOUBLE AS share
FROM totals
QUALIFY rank <= 10
