-- Length of stay in each of the eight age bands.
-- uses: clean_admissions, age_bands
SELECT band AS age_band, count(final_los) AS stays, avg(final_los) AS mean, median(final_los) AS median,
    quantile_cont(final_los, 0.25) AS q1, quantile_cont(final_los, 0.75) AS q3, q3 - q1 AS iqr
FROM age_bands LEFT JOIN clean_admissions ON age >= low AND age < high AND final_los >= 0
GROUP BY band
