-- Largest non-null number per year value.
SELECT year, max(number) AS max_number FROM name_counts GROUP BY year
