-- Reported rows numbered by number descending (nulls last), then year, state, gender, name.
SELECT row_number() OVER (
         ORDER BY number DESC NULLS LAST, year ASC NULLS LAST, state ASC NULLS LAST, gender ASC NULLS LAST,
                  name ASC NULLS LAST) AS position,
       state, gender, year, name, number
FROM reported_top_names
