-- Every day that a clean record mentions.
-- uses: clean_appointments, clean_admissions
SELECT strftime(date, '%Y%m%d')::BIGINT AS date_key, date,
    year(date) AS year, month(date) AS month, day(date) AS day, dayname(date) AS weekday
FROM (
    SELECT unnest([scheduledday::DATE, appointmentday::DATE]) AS date FROM clean_appointments
    UNION
    SELECT unnest([d_o_a, d_o_d]) FROM clean_admissions
)
WHERE date IS NOT NULL
