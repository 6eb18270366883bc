-- Mean census per month and year.
-- uses: fact_daily_census
SELECT grain, period, count(*) AS days, avg(occupied_beds) AS avg_occupied_beds
FROM (
    SELECT unnest(['month', 'year']) AS grain, unnest([date_key // 100, date_key // 10000])::VARCHAR AS period,
        occupied_beds
    FROM fact_daily_census
)
GROUP BY ALL
