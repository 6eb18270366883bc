-- The five indicators for each month.
-- uses: fact_appointments, fact_admissions, fact_discharges, fact_daily_census
SELECT month::VARCHAR AS year_month,
    (SELECT avg(occupied_beds) FROM fact_daily_census WHERE date_key // 100 = month) AS avg_occupied_beds,
    (SELECT count(*) FROM fact_admissions WHERE admission_date_key // 100 = month) AS admissions,
    (SELECT avg(los) FROM fact_admissions WHERE admission_date_key // 100 = month) AS avg_los,
    (SELECT count(*) FROM fact_discharges WHERE discharge_date_key // 100 = month) AS discharges,
    (SELECT count(*) FROM fact_appointments WHERE appointment_date_key // 100 = month) AS appointments,
    (SELECT avg(if(show_status = 'Yes', 1, 0)) FROM fact_appointments WHERE appointment_date_key // 100 = month)
        AS no_show_rate
FROM (
    SELECT date_key // 100 AS month FROM fact_daily_census
    UNION
    SELECT appointment_date_key // 100 FROM fact_appointments WHERE appointment_date_key IS NOT NULL
)
