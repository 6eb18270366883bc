-- Mean absolute error of four windows from every origin with 28 days behind it and 14 ahead.
-- uses: ward_occupancy
WITH origins AS (
    SELECT ward,
        list(occupied_beds) OVER (PARTITION BY ward ORDER BY date ROWS 27 PRECEDING) AS past,
        list(occupied_beds) OVER (PARTITION BY ward ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 14 FOLLOWING) AS future
    FROM ward_occupancy
    QUALIFY len(past) = 28 AND len(future) = 14
), errors AS (
    SELECT ward, window_days, count(*) AS origins,
        sum(list_sum([abs(list_sum(past[-window_days:]) - y * window_days) FOR y IN future]))
            / (count(*) * 14 * window_days) AS mae
    FROM (SELECT *, unnest([3, 7, 14, 28])::BIGINT AS window_days FROM origins)
    GROUP BY ward, window_days
)
SELECT *, row_number() OVER (PARTITION BY ward ORDER BY mae, window_days) = 1 AS is_best FROM errors
