-- Every reported row.
SELECT state, gender, year, name, number FROM reported_top_names
