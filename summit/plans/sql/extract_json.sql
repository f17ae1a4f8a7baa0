-- Each extract record as a compact JSON object keeping nulls.
SELECT CAST(json_object('state', state, 'gender', gender, 'year', year, 'name', name, 'number', number) AS VARCHAR) AS json
FROM name_counts_extract
