-- Appointments with a label and at least one feature.
-- uses: clean_appointments
SELECT * FROM clean_appointments
WHERE no_show_flag IS NOT NULL
    AND (coalesce(waitingdays, age, scholarship, sms_received, hypertension, diabetes, alcoholism, handcap) IS NOT NULL
        OR coalesce(gender, neighbourhood) IS NOT NULL)
