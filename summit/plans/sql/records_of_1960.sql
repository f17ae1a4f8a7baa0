-- Every record of 1960.
SELECT * FROM name_counts WHERE year = 1960
