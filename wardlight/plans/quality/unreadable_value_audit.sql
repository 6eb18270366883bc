-- Missing, readable and unreadable cells of each typed column.
-- uses: raw_appointments, raw_admissions, readings
WITH typed(dataset, kind, names) AS (VALUES
    ('appointments', 'time', ['scheduledday', 'appointmentday']),
    ('appointments', 'number',
        ['age', 'scholarship', 'hipertension', 'diabetes', 'alcoholism', 'handcap', 'sms_received']),
    ('admissions', 'date', ['d_o_a', 'd_o_d']),
    ('admissions', 'number', ['age', 'duration_of_stay'])
), cells AS (
    SELECT 'appointments' AS dataset, row_ord, column_name, text FROM raw_appointments
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_ord, received_at))))
    UNION ALL
    SELECT 'admissions', row_ord, column_name, text FROM raw_admissions
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_ord, received_at))))
), texts AS (
    SELECT dataset, column_name, text, count(row_ord) AS uses,
        CASE kind WHEN 'time' THEN time IS NOT NULL WHEN 'date' THEN date IS NOT NULL ELSE number IS NOT NULL END AS ok
    FROM (SELECT dataset, kind, unnest(names) AS column_name FROM typed)
    LEFT JOIN cells USING (dataset, column_name)
    LEFT JOIN readings USING (text)
    GROUP BY ALL
)
SELECT dataset, column_name,
    sum(if(text IS NULL, uses, 0))::BIGINT AS missing,
    sum(if(ok, uses, 0))::BIGINT AS readable,
    sum(if(text IS NOT NULL AND NOT ok, uses, 0))::BIGINT AS unreadable,
    first(text ORDER BY uses DESC, text) FILTER (text IS NOT NULL AND NOT ok) AS top_unreadable
FROM texts
GROUP BY ALL
