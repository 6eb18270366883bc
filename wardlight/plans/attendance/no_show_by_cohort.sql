-- Cohorts ranked by their share of missed appointments.
-- uses: clean_appointments, age_bands
SELECT * EXCLUDE (missed),
    missed / appointments AS no_show_rate,
    round_even(10000 * missed / appointments, 0) / 100 AS no_show_rate_pct,
    row_number() OVER (ORDER BY missed / appointments DESC, appointments DESC, neighbourhood, age_band) AS position
FROM (
    SELECT coalesce(neighbourhood, 'unknown') AS neighbourhood, coalesce(band, 'unknown') AS age_band,
        count(*) AS appointments, count(*) FILTER (no_show = 'Yes') AS missed
    FROM clean_appointments LEFT JOIN age_bands ON age >= low AND age < high
    GROUP BY ALL
)
