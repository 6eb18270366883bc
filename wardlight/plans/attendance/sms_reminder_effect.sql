-- No-show rates with and without a reminder for each wait.
-- uses: clean_appointments
SELECT waitingdays,
    count(*) FILTER (sms_received = 1) AS with_sms,
    count(*) FILTER (sms_received = 0) AS without_sms,
    avg(coalesce(no_show_flag, 0)) FILTER (sms_received = 1) AS rate_with_sms,
    avg(coalesce(no_show_flag, 0)) FILTER (sms_received = 0) AS rate_without_sms,
    rate_with_sms - rate_without_sms AS rate_difference
FROM clean_appointments
WHERE waitingdays IS NOT NULL AND sms_received IN (0, 1)
GROUP BY waitingdays
