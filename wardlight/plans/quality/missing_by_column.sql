-- Null cells of every column, raw and clean.
-- uses: clean_appointments, clean_admissions
WITH filled AS (
    FROM (
        SELECT 'appointments' AS dataset, 'raw' AS stage, count(*) AS row_count,
            count(COLUMNS(* EXCLUDE (row_ord, received_at))) FROM raw_appointments
        UNION ALL BY NAME
        SELECT 'admissions' AS dataset, 'raw' AS stage, count(*) AS row_count,
            count(COLUMNS(* EXCLUDE (row_ord, received_at))) FROM raw_admissions
        UNION ALL BY NAME
        SELECT 'appointments' AS dataset, 'clean' AS stage, count(*) AS row_count,
            count(COLUMNS(* EXCLUDE (row_ord))) FROM clean_appointments
        UNION ALL BY NAME
        SELECT 'admissions' AS dataset, 'clean' AS stage, count(*) AS row_count,
            count(COLUMNS(* EXCLUDE (row_ord))) FROM clean_admissions
    ) UNPIVOT (cells FOR column_name IN (COLUMNS(* EXCLUDE (dataset, stage, row_count))))
)
SELECT dataset, stage, column_name, row_count,
    row_count - cells AS null_count,
    round_even(1000 * null_count / nullif(row_count, 0), 0) / 1000 AS null_fraction
FROM filled
