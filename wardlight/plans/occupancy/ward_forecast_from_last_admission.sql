-- The mean of the week up to each ward's last admission, for each of the next 14 days.
-- uses: ward_occupancy
SELECT ward, days_ahead, last_day + days_ahead::INT AS date, forecast
FROM (
    SELECT ward, unnest(range(1, 15)) AS days_ahead, last_day, avg(occupied_beds) AS forecast
    FROM (SELECT coalesce(ward, 'Unknown') AS ward, max(d_o_a) AS last_day FROM clean_admissions GROUP BY 1)
    JOIN ward_occupancy USING (ward)
    WHERE date BETWEEN last_day - 6 AND last_day
    GROUP BY ward, last_day
)
