-- Rows of each dataset before and after cleaning.
-- uses: clean_appointments, clean_admissions
SELECT *, rows_raw - rows_clean AS rows_removed
FROM (
    SELECT 'appointments', (SELECT count(*) FROM appointments), count(*) FROM clean_appointments
    UNION ALL
    SELECT 'admissions', (SELECT count(*) FROM admissions), count(*) FROM clean_admissions
) sizes(dataset, rows_raw, rows_clean)
