-- Daily beds, their moving average, and the last average carried 14 days on.
-- uses: daily_occupancy
WITH series AS (
    SELECT date, occupied_beds AS actual, avg(occupied_beds) OVER week AS level, count(*) OVER week AS seen
    FROM daily_occupancy
    WINDOW week AS (ORDER BY date ROWS 6 PRECEDING)
)
SELECT date, actual, if(seen > 2, level, NULL) AS moving_average, NULL::DOUBLE AS forecast FROM series
UNION ALL
SELECT max(date) + unnest(range(1, 15))::INT, NULL, NULL, arg_max(level, date) FROM series HAVING count(*) > 0
