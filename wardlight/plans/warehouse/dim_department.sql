-- Locations numbered in order of first appearance.
-- uses: clean_appointments
SELECT neighbourhood AS department_name,
    row_number() OVER (ORDER BY min(row_ord)) AS department_id,
    'OutpatientLocation' AS category
FROM clean_appointments
WHERE neighbourhood IS NOT NULL
GROUP BY neighbourhood
