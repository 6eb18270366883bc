-- The eight emptiest columns of each clean table.
-- uses: missing_by_column
SELECT dataset,
    row_number() OVER (PARTITION BY dataset ORDER BY null_fraction DESC, column_name) AS position,
    column_name, null_fraction
FROM missing_by_column
WHERE stage = 'clean' AND row_count > 0
QUALIFY position <= 8
