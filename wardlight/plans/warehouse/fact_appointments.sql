-- One row per clean appointment, with its keys.
-- uses: dim_department
SELECT patientid AS patient_key, appointmentid AS appointment_id,
    strftime(appointmentday, '%Y%m%d')::BIGINT AS appointment_date_key,
    strftime(scheduledday, '%Y%m%d')::BIGINT AS scheduled_date_key,
    sms_received, no_show AS show_status, waitingdays AS waiting_days, department_id
FROM clean_appointments LEFT JOIN dim_department ON neighbourhood = department_name
