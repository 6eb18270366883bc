-- The first record of each key over both loads, and what the second load did to it.
-- uses: typed_appointments
SELECT patientid AS patient_key, appointmentid AS appointment_id,
    strftime(appointmentday, '%Y%m%d')::BIGINT AS appointment_date_key,
    strftime(scheduledday, '%Y%m%d')::BIGINT AS scheduled_date_key,
    sms_received, no_show AS show_status, waitingdays AS waiting_days, row_ord,
    CASE WHEN early THEN 'kept' WHEN bool_or(early) OVER pair THEN 'replaced' ELSE 'inserted' END AS action
FROM (SELECT *, received_at < TIMESTAMPTZ '2024-07-01 00:00:00+00' AS early FROM typed_appointments)
WINDOW pair AS (PARTITION BY patientid, appointmentid)
QUALIFY row_ord = min(row_ord) OVER pair
