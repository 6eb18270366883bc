-- One row per clean admission, keyed by its first day.
-- uses: clean_admissions
SELECT mrd_no AS patient_key, strftime(d_o_a, '%Y%m%d')::BIGINT AS admission_date_key,
    final_los AS los, type_of_admission_emergency_opd AS admission_type
FROM clean_admissions
