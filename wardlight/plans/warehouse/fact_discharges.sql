-- One row per clean admission, keyed by its last day.
-- uses: clean_admissions
SELECT mrd_no AS patient_key, strftime(d_o_d, '%Y%m%d')::BIGINT AS discharge_date_key, outcome_norm AS outcome
FROM clean_admissions
