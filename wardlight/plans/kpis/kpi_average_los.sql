-- Mean stay per period, admission type and the patient dimension's gender.
-- uses: dim_patient
SELECT grain, period, type_of_admission_emergency_opd AS admission_type,
    coalesce(p.gender, 'Unknown') AS patient_gender, count(*) AS admissions, avg(final_los) AS avg_los
FROM (
    SELECT *, unnest(['day', 'month', 'year']) AS grain, left(strftime(d_o_a, '%Y%m%d'), unnest([8, 6, 4])) AS period
    FROM clean_admissions
)
LEFT JOIN dim_patient p ON mrd_no = patient_key
WHERE d_o_a IS NOT NULL AND admission_type IS NOT NULL
GROUP BY ALL
