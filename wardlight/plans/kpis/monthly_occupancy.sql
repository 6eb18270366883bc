-- Mean census of each month.
-- uses: fact_daily_census
SELECT (date_key // 100)::VARCHAR AS year_month, avg(occupied_beds) AS avg_occupied_beds
FROM fact_daily_census
GROUP BY ALL
