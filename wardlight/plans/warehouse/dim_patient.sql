-- Each patient with the attributes of the first appointment, or else of the first admission.
-- uses: clean_appointments, clean_admissions
SELECT patientid AS patient_key, 'appointments' AS source, age, gender, neighbourhood
FROM clean_appointments
WHERE row_ord IN (SELECT min(row_ord) FROM clean_appointments WHERE patientid IS NOT NULL GROUP BY patientid)
UNION ALL
SELECT mrd_no, 'admissions', age, gender, NULL
FROM clean_admissions ANTI JOIN clean_appointments ON mrd_no = patientid
WHERE row_ord IN (SELECT min(row_ord) FROM clean_admissions WHERE mrd_no IS NOT NULL GROUP BY mrd_no)
