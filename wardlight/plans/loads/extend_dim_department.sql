-- The locations of the first load, then those new in the second, each load cleaned on its own.
-- uses: raw_appointments
WITH cleaned AS (
    SELECT neighbourhood, row_ord, received_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00' AS late
    FROM raw_appointments
    QUALIFY row_ord = min(row_ord) OVER (PARTITION BY late, patientid, appointmentid)
)
SELECT neighbourhood AS department_name, row_number() OVER (ORDER BY late, row_ord) AS department_id,
    'OutpatientLocation' AS category, if(late, 'inserted', 'kept') AS action
FROM (SELECT DISTINCT ON (neighbourhood) * FROM cleaned WHERE neighbourhood IS NOT NULL ORDER BY late, row_ord)
