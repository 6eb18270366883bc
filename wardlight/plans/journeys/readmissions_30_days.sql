-- Each completed stay that the patient survived, and the first admission after it.
-- uses: clean_admissions
SELECT a.row_ord, a.mrd_no, a.d_o_d, min(b.d_o_a) AS next_admission,
    (next_admission - a.d_o_d)::BIGINT AS days_to_next, coalesce(days_to_next <= 30, false) AS readmitted
FROM clean_admissions a
LEFT JOIN clean_admissions b ON b.mrd_no = a.mrd_no AND b.d_o_a > a.d_o_d
WHERE a.mrd_no IS NOT NULL AND a.d_o_d >= a.d_o_a AND a.outcome_norm IS DISTINCT FROM 'DEATH'
GROUP BY a.row_ord, a.mrd_no, a.d_o_d
