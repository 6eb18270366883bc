-- Each ward's stays begun by each day minus those ended before it, floored at 0, and the moving average.
-- uses: clean_admissions
WITH stays AS (
    SELECT coalesce(ward, 'Unknown') AS ward, d_o_a, d_o_d FROM clean_admissions
), series AS (
    SELECT ward, date, greatest(count(*) FILTER (d_o_a <= date) - count(*) FILTER (d_o_d < date), 0) AS occupied_beds
    FROM (
        SELECT ward, unnest(
            generate_series(min(least(d_o_a, d_o_d + 1)), max(greatest(d_o_a, d_o_d + 1)), INTERVAL 1 DAY)
        )::DATE AS date
        FROM stays
        GROUP BY ward
    )
    JOIN stays USING (ward)
    GROUP BY ALL
)
SELECT *, if(count(*) OVER week > 2, avg(occupied_beds) OVER week, NULL) AS moving_average
FROM series
WINDOW week AS (PARTITION BY ward ORDER BY date ROWS 6 PRECEDING)
