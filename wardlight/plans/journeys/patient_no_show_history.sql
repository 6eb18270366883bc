-- Each appointment paired with the patient's other appointments held before its day of booking.
-- uses: clean_appointments
SELECT a.row_ord, a.patientid,
    count(b.row_ord) AS prior_appointments,
    count(*) FILTER (b.no_show_flag = 1) AS prior_no_shows,
    prior_no_shows / nullif(prior_appointments, 0) AS prior_no_show_rate,
    max(b.appointmentday)::DATE AS last_appointment
FROM clean_appointments a
LEFT JOIN clean_appointments b
    ON b.patientid = a.patientid AND b.row_ord <> a.row_ord AND b.appointmentday::DATE < a.scheduledday::DATE
WHERE a.patientid IS NOT NULL AND a.scheduledday IS NOT NULL
GROUP BY a.row_ord, a.patientid
