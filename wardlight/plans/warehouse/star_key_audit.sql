-- Rows, distinct keys and null keys of the seven tables.
-- uses: dim_patient, dim_date, fact_appointments, fact_admissions, fact_discharges, fact_daily_census
WITH counts(table_name, row_count, distinct_keys, whole_keys) AS (
    SELECT 'dim_patient', count(*), count(DISTINCT [patient_key]), count(patient_key) FROM dim_patient
    UNION ALL
    SELECT 'dim_date', count(*), count(DISTINCT [date_key]), count(date_key)
    FROM (SELECT date_key FROM dim_date UNION SELECT date_key FROM fact_daily_census)
    UNION ALL
    SELECT 'dim_department', count(*), count(DISTINCT [department_id]), count(department_id) FROM dim_department
    UNION ALL
    SELECT 'fact_appointments', count(*), count(DISTINCT [appointment_id]), count(appointment_id) FROM fact_appointments
    UNION ALL
    SELECT 'fact_admissions', count(*), count(DISTINCT [patient_key, admission_date_key::VARCHAR]),
        count(patient_key || admission_date_key) FROM fact_admissions
    UNION ALL
    SELECT 'fact_discharges', count(*), count(DISTINCT [patient_key, discharge_date_key::VARCHAR]),
        count(patient_key || discharge_date_key) FROM fact_discharges
    UNION ALL
    SELECT 'fact_daily_census', count(*), count(DISTINCT [date_key]), count(date_key) FROM fact_daily_census
)
SELECT table_name, row_count, distinct_keys,
    row_count - whole_keys AS null_key_rows,
    row_count - distinct_keys AS duplicate_rows,
    null_key_rows + duplicate_rows = 0 AS key_holds
FROM counts
