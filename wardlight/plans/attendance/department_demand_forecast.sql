-- Daily attendance per department, its moving average, and the last average carried 14 days on.
-- uses: clean_appointments
WITH visits AS (
    SELECT row_ord, coalesce(neighbourhood, 'unknown') AS department_name, appointmentday::DATE AS date
    FROM clean_appointments
    WHERE no_show_flag = 0 AND appointmentday IS NOT NULL
), series AS (
    SELECT department_name, date, count(row_ord) AS actual,
        avg(count(row_ord)) OVER week AS level, count(*) OVER week AS seen
    FROM (
        SELECT department_name, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
        FROM visits GROUP BY department_name
    )
    LEFT JOIN visits USING (department_name, date)
    GROUP BY department_name, date
    WINDOW week AS (PARTITION BY department_name ORDER BY date ROWS 6 PRECEDING)
)
SELECT department_name, date, actual, if(seen > 2, level, NULL) AS moving_average, NULL::DOUBLE AS forecast FROM series
UNION ALL
SELECT department_name, max(date) + unnest(range(1, 15))::INT, NULL, NULL, arg_max(level, date)
FROM series
GROUP BY department_name
