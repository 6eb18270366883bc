-- Length of stay for each admission type.
-- uses: clean_admissions
SELECT coalesce(type_of_admission_emergency_opd, 'Unknown') AS admission_type,
    count(*) AS stays, avg(final_los) AS mean, median(final_los) AS median,
    quantile_cont(final_los, 0.25) AS q1, quantile_cont(final_los, 0.75) AS q3, q3 - q1 AS iqr
FROM clean_admissions
WHERE final_los >= 0
GROUP BY 1
