-- Each mapped field, its warehouse table and its filled rows.
-- uses: missing_by_column
SELECT dataset, column_name AS field, target_table, row_count, row_count - null_count AS filled_rows
FROM missing_by_column
JOIN (VALUES
    ('appointments', 'dim_patient',
        ['patientid', 'gender', 'age', 'scholarship', 'hypertension', 'diabetes', 'alcoholism', 'handcap']),
    ('appointments', 'dim_department', ['neighbourhood']),
    ('appointments', 'fact_appointments',
        ['appointmentid', 'scheduledday', 'appointmentday', 'sms_received', 'no_show', 'waitingdays']),
    ('admissions', 'dim_patient', ['mrd_no', 'age', 'gender']),
    ('admissions', 'fact_admissions', ['d_o_a', 'type_of_admission_emergency_opd', 'duration_of_stay', 'final_los']),
    ('admissions', 'fact_discharges', ['d_o_d', 'outcome', 'outcome_norm'])
) mapping(dataset, target_table, fields) USING (dataset)
WHERE stage = 'clean' AND list_contains(fields, column_name)
