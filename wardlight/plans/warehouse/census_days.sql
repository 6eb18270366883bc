-- Every day from the first to the last date of any stay.
-- uses: clean_admissions
SELECT unnest(generate_series(min(least(d_o_a, d_o_d)), max(greatest(d_o_a, d_o_d)), INTERVAL 1 DAY))::DATE AS date
FROM clean_admissions
