-- Scenarios for the 14 days after 2024-12-31, in sevenths of a bed: the forecast plus each of its past errors.
-- uses: ward_occupancy, bed_figures
WITH calendar AS (
    SELECT ward, unnest(generate_series(min(date), DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS date
    FROM ward_occupancy
    GROUP BY ward
), days AS (
    SELECT ward, date, occupied_beds, if(count(*) OVER week = 7, sum(occupied_beds) OVER week, NULL) AS level
    FROM calendar ASOF JOIN ward_occupancy USING (ward, date)
    WINDOW week AS (PARTITION BY ward ORDER BY date ROWS 6 PRECEDING)
), ahead AS (
    SELECT ward, days_ahead, date + days_ahead::INTEGER AS date, level
    FROM days, generate_series(1, 14) AS horizon(days_ahead)
    WHERE date = DATE '2024-12-31' AND level IS NOT NULL
), demands AS (
    SELECT a.ward, days_ahead, greatest(a.level + 7 * later.occupied_beds - past.level, 0) AS demand
    FROM ahead a
    JOIN days past ON past.ward = a.ward AND past.level IS NOT NULL
    JOIN days later ON later.ward = past.ward AND later.date = past.date + days_ahead::INTEGER
)
SELECT a.ward, a.days_ahead, date, level / 7 AS forecast, count(demand) AS scenarios,
    ceil(list_sort(list(demand))[(95 * count(demand) + 99) // 100] / 7)::BIGINT AS beds_needed,
    staffed_beds, avg((demand > 7::HUGEINT * staffed_beds)::INTEGER) AS shortage_risk
FROM ahead a
ASOF LEFT JOIN bed_figures f ON a.ward = f.ward AND date >= valid_from
LEFT JOIN demands d ON d.ward = a.ward AND d.days_ahead = a.days_ahead
GROUP BY a.ward, a.days_ahead, date, level, staffed_beds
