-- Errors of the last week's mean over the next 14 days, from each ward's own origins.
-- uses: ward_occupancy
WITH origins AS (
    SELECT ward,
        max(date) - 14 * unnest(generate_series(1, greatest(1, least(4, (count(*) - 21) // 14))))::INT AS fold_origin
    FROM ward_occupancy
    GROUP BY ward
), forecasts AS (
    SELECT ward, fold_origin, avg(occupied_beds) AS f
    FROM origins JOIN ward_occupancy USING (ward)
    WHERE date BETWEEN fold_origin - 6 AND fold_origin
    GROUP BY ALL
    HAVING count(*) = 7
)
SELECT ward, fold_origin, count(*) AS horizon_days,
    round_even(avg(abs(f - y)) * 1000, 0) / 1000 AS mae,
    round_even(sqrt(avg(pow(f - y, 2))) * 1000, 0) / 1000 AS rmse,
    round_even(round(avg(if(f + y = 0, 0, 2 * abs(f - y) / (f + y))) * 10000, 8), 0) / 100 AS smape
FROM forecasts JOIN (SELECT ward, date, occupied_beds AS y FROM ward_occupancy) USING (ward)
WHERE date BETWEEN fold_origin + 1 AND fold_origin + 14
GROUP BY ALL
