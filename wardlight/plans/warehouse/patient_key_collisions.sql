-- Keys in both sources, with the first record of each.
-- uses: clean_appointments, clean_admissions
SELECT patientid AS patient_key,
    o.age AS outpatient_age, code AS outpatient_gender, i.age AS inpatient_age, i.gender AS inpatient_gender,
    abs(o.age - i.age) AS age_gap, code <> i.gender AS gender_differs
FROM (SELECT DISTINCT ON (patientid) * FROM clean_appointments ORDER BY row_ord) o
JOIN (SELECT DISTINCT ON (mrd_no) * FROM clean_admissions ORDER BY row_ord) i ON patientid = mrd_no
LEFT JOIN readings ON text = o.gender
