-- The lines of the plain CSV export of the extract: header, then one line per record.
SELECT 'state,gender,year,name,number' AS line, true AS is_header
UNION ALL
SELECT concat_ws(',', coalesce(state, 'null'), coalesce(gender, 'null'), coalesce(CAST(year AS VARCHAR), 'null'),
                 coalesce(name, 'null'), coalesce(CAST(number AS VARCHAR), 'null')), false FROM name_counts_extract
