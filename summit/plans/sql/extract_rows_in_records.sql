-- Distinct extract rows that also occur in the full records.
SELECT * FROM name_counts_extract INTERSECT SELECT * FROM name_counts
