-- Each ward's admissions, discharges and balance on the days that have any.
-- uses: clean_admissions
WITH stays AS (SELECT coalesce(ward, 'Unknown') AS ward, d_o_a, d_o_d FROM clean_admissions)
SELECT ward, date,
    count(*) FILTER (d_o_a = date) AS admissions,
    count(*) FILTER (d_o_d = date) AS discharges,
    count(*) FILTER (d_o_a <= date) - count(*) FILTER (d_o_d <= date) AS occupied_beds
FROM (SELECT DISTINCT ward, unnest([d_o_a, d_o_d]) AS date FROM stays) JOIN stays USING (ward)
WHERE date IS NOT NULL
GROUP BY ALL
