-- The three event facts with their dimension attributes.
-- uses: dim_patient, dim_date, fact_appointments, fact_admissions, fact_discharges
WITH events(event, patient_key, date_key, department_id) AS (
    SELECT 'appointment', patient_key, appointment_date_key, department_id FROM fact_appointments
    UNION ALL
    SELECT 'admission', patient_key, admission_date_key, NULL FROM fact_admissions
    UNION ALL
    SELECT 'discharge', patient_key, discharge_date_key, NULL FROM fact_discharges
)
SELECT event, patient_key, date_key, weekday,
    source AS patient_source, age AS patient_age, gender AS patient_gender, department_name
FROM events
LEFT JOIN dim_patient USING (patient_key)
LEFT JOIN dim_date USING (date_key)
LEFT JOIN dim_department USING (department_id)
