-- Every extract record.
SELECT state, gender, year, name, number FROM name_counts_extract
