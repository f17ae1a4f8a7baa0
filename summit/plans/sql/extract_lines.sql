-- Each extract record as one comma-joined line.
SELECT concat_ws(',', coalesce(state, 'null'), coalesce(gender, 'null'), coalesce(CAST(year AS VARCHAR), 'null'),
                 coalesce(name, 'null'), coalesce(CAST(number AS VARCHAR), 'null')) AS line FROM name_counts_extract
