-- Year, name, number as births and a constant source label.
SELECT year, name, number AS births, 'extract' AS source FROM name_counts_extract
