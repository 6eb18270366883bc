-- Arrivals, departures on the day after discharge, and their running balance floored at 0.
-- uses: clean_admissions
WITH flow AS (
    SELECT date,
        (SELECT count(*) FROM clean_admissions WHERE d_o_a = date) AS arrivals,
        (SELECT count(*) FROM clean_admissions WHERE d_o_d + 1 = date) AS departures
    FROM (
        SELECT unnest(
            generate_series(min(least(d_o_a, d_o_d + 1)), max(greatest(d_o_a, d_o_d + 1)), INTERVAL 1 DAY)
        )::DATE AS date
        FROM clean_admissions
    )
)
SELECT *, arrivals - departures AS net_flow,
    greatest(sum(arrivals - departures) OVER (ORDER BY date), 0)::BIGINT AS occupied_beds
FROM flow
