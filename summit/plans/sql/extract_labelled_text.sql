-- Each extract record as Birth{...} labelled text.
SELECT 'Birth{state=''' || coalesce(state, 'null') || ''', gender=''' || coalesce(gender, 'null')
       || ''', year=' || coalesce(CAST(year AS VARCHAR), 'null') || ', name=''' || coalesce(name, 'null')
       || ''', number=' || coalesce(CAST(number AS VARCHAR), 'null') || '}' AS text
FROM name_counts_extract
