-- Volume, gaps and worst lag per dataset and day of arrival.
-- uses: raw_appointments, raw_admissions, readings
WITH arrivals(dataset, received_on, patient, cell, event_day) AS (
    SELECT 'appointments', make_timestamp(epoch_us(received_at))::DATE, patientid, appointmentday, time::DATE
    FROM raw_appointments LEFT JOIN readings ON text = appointmentday
    UNION ALL
    SELECT 'admissions', make_timestamp(epoch_us(received_at))::DATE, mrd_no, d_o_d, date
    FROM raw_admissions LEFT JOIN readings ON text = d_o_d
)
SELECT dataset, received_on, count(*) AS records,
    count(*) - count(patient) AS missing_patient,
    count(*) - count(cell) AS missing_day,
    count(cell) - count(event_day) AS unreadable_day,
    max(received_on - event_day)::BIGINT AS max_lag_days
FROM arrivals
GROUP BY ALL
