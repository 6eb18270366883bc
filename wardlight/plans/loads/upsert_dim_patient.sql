-- The deciding record of each patient over both loads, and what the second load did to it.
-- uses: typed_appointments, typed_admissions
WITH records AS (
    SELECT patientid AS patient_key, 'appointments' AS source, age, gender, neighbourhood, row_ord, received_at
    FROM typed_appointments
    UNION ALL
    SELECT mrd_no, 'admissions', age, gender, NULL, row_ord, received_at FROM typed_admissions
)
SELECT patient_key, source, age, gender, neighbourhood,
    CASE WHEN early THEN 'kept' WHEN bool_or(early) OVER (PARTITION BY patient_key) THEN 'replaced' ELSE 'inserted' END
        AS action
FROM (SELECT *, received_at < TIMESTAMPTZ '2024-07-01 00:00:00+00' AS early FROM records)
WHERE patient_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY patient_key ORDER BY source = 'admissions', row_ord) = 1
