-- Each rule that each clean admission breaks.
-- uses: clean_admissions
SELECT * FROM (
    SELECT row_ord,
        unnest([
            CASE WHEN mrd_no IS NULL THEN 'missing_id' END,
            CASE WHEN d_o_a IS NULL THEN 'no_admission_date' END,
            CASE WHEN d_o_d IS NULL THEN 'no_discharge_date' END,
            CASE WHEN computed_los < 0 THEN 'ends_before_start' END,
            CASE WHEN coalesce(final_los, -1) < 0 THEN 'invalid_los' END,
            CASE WHEN age IS NULL OR age < 0 OR age >= 120 THEN 'no_age_band' END
        ]) AS rule,
        mrd_no
    FROM clean_admissions
)
WHERE rule IS NOT NULL
