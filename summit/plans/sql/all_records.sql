-- Every name count record.
SELECT state, gender, year, name, number FROM name_counts
