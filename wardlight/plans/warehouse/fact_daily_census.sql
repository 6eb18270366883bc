-- Stays begun by each day, minus stays ended by it.
-- uses: census_days
SELECT strftime(date, '%Y%m%d')::BIGINT AS date_key,
    (SELECT count(*) FROM clean_admissions WHERE d_o_a <= date)
        - (SELECT count(*) FROM clean_admissions WHERE d_o_d <= date) AS occupied_beds
FROM census_days
