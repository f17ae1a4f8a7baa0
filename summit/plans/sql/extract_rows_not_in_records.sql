-- Distinct extract rows absent from the full records.
SELECT * FROM name_counts_extract EXCEPT SELECT * FROM name_counts
