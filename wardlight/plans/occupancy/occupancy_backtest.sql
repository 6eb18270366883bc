-- Errors of the last week's mean over the next 14 days, from origins 14 days apart.
-- uses: daily_occupancy
WITH origins AS (
    SELECT max(date) - 14 * unnest(generate_series(1, greatest(1, least(4, (count(*) - 21) // 14))))::INT AS fold_origin
    FROM daily_occupancy
), forecasts AS (
    SELECT fold_origin, avg(occupied_beds) AS f
    FROM origins JOIN daily_occupancy ON date BETWEEN fold_origin - 6 AND fold_origin
    GROUP BY ALL
    HAVING count(*) = 7
)
SELECT fold_origin, count(*) AS horizon_days,
    round_even(avg(abs(f - y)) * 1000, 0) / 1000 AS mae,
    round_even(sqrt(avg(pow(f - y, 2))) * 1000, 0) / 1000 AS rmse,
    round_even(round(avg(if(f + y = 0, 0, 2 * abs(f - y) / (f + y))) * 10000, 8), 0) / 100 AS smape
FROM forecasts
JOIN (SELECT date, occupied_beds AS y FROM daily_occupancy) ON date BETWEEN fold_origin + 1 AND fold_origin + 14
GROUP BY ALL
