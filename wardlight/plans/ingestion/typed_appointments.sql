-- Every outpatient record with its columns typed and derived, repeats included.
-- uses: raw_appointments, readings
SELECT *,
    floor(date_diff('second', scheduledday, appointmentday) / 86400)::BIGINT AS waitingdays,
    (CASE no_show WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END)::DOUBLE AS no_show_flag
FROM (
    SELECT row_ord, received_at, patientid, appointmentid, gender,
        (SELECT time FROM readings WHERE text = scheduledday) AS scheduledday,
        (SELECT time FROM readings WHERE text = appointmentday) AS appointmentday,
        (SELECT number FROM readings WHERE text = age) AS age,
        neighbourhood,
        (SELECT number FROM readings WHERE text = scholarship) AS scholarship,
        (SELECT number FROM readings WHERE text = hipertension) AS hypertension,
        (SELECT number FROM readings WHERE text = diabetes) AS diabetes,
        (SELECT number FROM readings WHERE text = alcoholism) AS alcoholism,
        (SELECT number FROM readings WHERE text = handcap) AS handcap,
        (SELECT number FROM readings WHERE text = sms_received) AS sms_received,
        no_show
    FROM raw_appointments
)
