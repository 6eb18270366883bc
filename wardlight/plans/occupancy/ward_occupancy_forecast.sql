-- The mean of each ward's last week, for each of the next 14 days.
-- uses: ward_occupancy
SELECT ward, days_ahead, last_day + days_ahead::INT AS date, forecast
FROM (
    SELECT ward, unnest(range(1, 15)) AS days_ahead, max(date) AS last_day,
        list_avg(arg_max(occupied_beds, date, 7)) AS forecast
    FROM ward_occupancy
    GROUP BY ward
)
