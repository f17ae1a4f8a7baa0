WITH records AS (SELECT DISTINCT state, gender, year, name, number FROM name_counts)
SELECT r.state, r.gender, r.year, r.name, r.number,
    (SELECT count(*) > 0 FROM records c
        WHERE c.state IS NOT DISTINCT FROM r.state AND c.gender IS NOT DISTINCT FROM r.gender AND c.year IS NOT DISTINCT FROM r.year
            AND c.name IS NOT DISTINCT FROM r.name AND c.number IS NOT DISTINCT FROM r.number) AS found,
    (SELECT max(c.number) FROM records c
        WHERE c.state IS NOT DISTINCT FROM r.state AND c.gender IS NOT DISTINCT FROM r.gender AND c.year IS NOT DISTINCT FROM r.year
            AND c.name IS NOT DISTINCT FROM r.name) AS source_number,
    CASE WHEN r.number IS NOT NULL THEN
        (SELECT count(*) FROM records c WHERE c.year IS NOT DISTINCT FROM r.year AND c.number > r.number)
    END AS higher_records
FROM reported_top_names r
