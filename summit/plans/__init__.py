"""Named queries over the baby-name tables, the two end-to-end jobs, and SQL
statements of each query's result used to check it."""
