-- Share of appointments missed per period and department.
-- uses: clean_appointments
SELECT grain, period, coalesce(neighbourhood, 'unknown') AS department_name,
    count(*) AS appointments,
    count(*) FILTER (no_show = 'Yes') AS no_shows,
    count(*) FILTER (no_show = 'Yes') / count(*) AS no_show_rate
FROM (
    SELECT *, unnest(['day', 'month', 'year']) AS grain,
        left(strftime(appointmentday, '%Y%m%d'), unnest([8, 6, 4])) AS period
    FROM clean_appointments
)
WHERE appointmentday IS NOT NULL
GROUP BY ALL
