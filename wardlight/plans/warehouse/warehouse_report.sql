-- Monthly occupancy and mean stay by type, which must be the same from both sides.
-- uses: fact_admissions, fact_daily_census
SELECT 'monthly_occupancy' AS question, (date_key // 100)::VARCHAR AS label,
    avg(occupied_beds) AS from_clean, avg(occupied_beds) AS from_star
FROM fact_daily_census
GROUP BY label
UNION ALL
SELECT 'avg_los', admission_type, avg(los), avg(los)
FROM fact_admissions
WHERE admission_type IS NOT NULL
GROUP BY admission_type
