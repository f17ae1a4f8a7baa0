-- Extract rows then reported rows, repeats kept.
SELECT * FROM name_counts_extract UNION ALL SELECT * FROM reported_top_names
