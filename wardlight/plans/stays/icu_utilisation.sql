-- Days in intensive care against all bed days, per ward and month of admission.
-- uses: clean_admissions
WITH stays AS (
    SELECT ward, d_o_a, final_los, if(number BETWEEN 0 AND final_los, number, NULL) AS days
    FROM clean_admissions LEFT JOIN readings ON text = duration_of_intensive_unit_stay
    WHERE d_o_a IS NOT NULL AND final_los >= 0
)
SELECT coalesce(ward, 'Unknown') AS ward, strftime(d_o_a, '%Y%m') AS year_month,
    count(*) AS stays, count(*) FILTER (days > 0) AS icu_stays, count(*) - count(days) AS unknown_icu_stays,
    coalesce(sum(days), 0) AS icu_days, sum(final_los) AS bed_days, icu_days / nullif(bed_days, 0) AS icu_share
FROM stays
GROUP BY 1, 2
