-- Each patient's outpatient and inpatient totals.
-- uses: clean_appointments, clean_admissions
SELECT patient_key, coalesce(o.visits, 0) AS appointments, coalesce(o.missed, 0) AS no_shows,
    coalesce(i.stays, 0) AS admissions, coalesce(i.days, 0) AS bed_days,
    least(o.earliest, i.earliest) AS first_contact, greatest(o.latest, i.latest) AS last_contact
FROM (
    SELECT patientid AS patient_key, count(*) AS visits, count(*) FILTER (no_show_flag = 1) AS missed,
        min(appointmentday)::DATE AS earliest, max(appointmentday)::DATE AS latest
    FROM clean_appointments GROUP BY ALL
) o
FULL JOIN (
    SELECT mrd_no AS patient_key, count(*) AS stays, sum(final_los) FILTER (final_los >= 0) AS days,
        min(d_o_a) AS earliest, max(d_o_a) AS latest
    FROM clean_admissions GROUP BY ALL
) i USING (patient_key)
WHERE patient_key IS NOT NULL
