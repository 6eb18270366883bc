-- The four kinds of stay that make up each day's census.
-- uses: census_days
SELECT *, complete_stays + never_discharged - never_admitted - reversed_stays AS occupied_beds
FROM (
    SELECT date,
        (SELECT count(*) FROM clean_admissions WHERE d_o_a <= date AND d_o_d > date) AS complete_stays,
        (SELECT count(*) FROM clean_admissions WHERE d_o_a <= date AND d_o_d IS NULL) AS never_discharged,
        (SELECT count(*) FROM clean_admissions WHERE d_o_d <= date AND d_o_a IS NULL) AS never_admitted,
        (SELECT count(*) FROM clean_admissions WHERE d_o_d <= date AND d_o_a > date) AS reversed_stays
    FROM census_days
)
