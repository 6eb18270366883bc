-- Each discharge paired with the patient's appointments 1 to 30 days later.
-- uses: clean_appointments, clean_admissions
SELECT s.row_ord, mrd_no, d_o_d, count(a.row_ord) AS follow_ups, count(*) FILTER (no_show_flag = 1) AS missed,
    min(appointmentday)::DATE AS first_follow_up
FROM clean_admissions s
LEFT JOIN clean_appointments a ON patientid = mrd_no AND appointmentday::DATE - d_o_d BETWEEN 1 AND 30
WHERE mrd_no IS NOT NULL AND d_o_d IS NOT NULL
GROUP BY ALL
