SELECT state, gender, year, name, number
FROM name_counts
QUALIFY row_number() OVER (
    PARTITION BY state, gender, name
    ORDER BY number DESC NULLS LAST, year DESC NULLS LAST
) = 1
