-- Mean stay of each known admission type.
-- uses: fact_admissions
SELECT admission_type, avg(los) AS avg_los FROM fact_admissions WHERE admission_type IS NOT NULL GROUP BY ALL
