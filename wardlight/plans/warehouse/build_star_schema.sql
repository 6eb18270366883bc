-- The sizes of the seven tables.
-- uses: star_key_audit
SELECT table_name, if(starts_with(table_name, 'dim'), 'Dimension', 'Fact') AS table_type, row_count
FROM star_key_audit
