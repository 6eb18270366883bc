-- Seconds from booking to appointment, for labelled appointments that have both times.
-- uses: clean_appointments
SELECT coalesce(neighbourhood, 'unknown') AS neighbourhood, no_show_flag = 1 AS missed,
    date_diff('second', scheduledday, appointmentday) AS score
FROM clean_appointments
WHERE missed IS NOT NULL AND score IS NOT NULL
