-- Each rule that each clean appointment breaks.
-- uses: clean_appointments
SELECT * FROM (
    SELECT row_ord,
        unnest([
            CASE WHEN patientid IS NULL OR appointmentid IS NULL THEN 'missing_id' END,
            CASE WHEN waitingdays IS NULL THEN 'no_wait' END,
            CASE WHEN scheduledday::DATE > appointmentday::DATE THEN 'booked_after' END,
            CASE WHEN age IS NULL OR age < 0 OR age >= 120 THEN 'no_age_band' END,
            CASE WHEN no_show IS NULL OR no_show NOT IN ('Yes', 'No') THEN 'no_label' END
        ]) AS rule,
        patientid, appointmentid
    FROM clean_appointments
)
WHERE rule IS NOT NULL
