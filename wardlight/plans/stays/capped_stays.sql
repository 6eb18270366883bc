-- Each valid stay under its admission type and under its outcome, capped at the 95th percentile.
-- uses: clean_admissions
SELECT unnest(['admission_type', 'outcome']) AS dimension,
    unnest([coalesce(type_of_admission_emergency_opd, 'Unknown'), coalesce(outcome_norm, 'Unknown')]) AS label,
    cap, least(final_los, cap) AS days
FROM (SELECT *, quantile_cont(final_los, 0.95) OVER () AS cap FROM clean_admissions WHERE final_los >= 0)
