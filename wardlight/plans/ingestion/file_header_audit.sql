-- Each header field, its normalised name, and the standard column that it feeds.
-- uses: delivered_lines
WITH standard AS (
    SELECT 'appointments' AS dataset, unnest([
        ['patientid'], ['appointmentid'], ['gender'], ['scheduledday'], ['appointmentday'], ['age'],
        ['neighbourhood'], ['scholarship'], ['hypertension', 'hipertension'], ['diabetes'], ['alcoholism'],
        ['handcap'], ['sms_received'], ['no_show']
    ]) AS names
    UNION ALL
    SELECT 'admissions', unnest([
        ['sno'], ['mrd_no'],
        ['d_o_a', 'doa', 'date_of_admission', 'admission_date'],
        ['d_o_d', 'dod', 'date_of_discharge', 'discharge_date'],
        ['age'], ['gender'], ['type_of_admission_emergency_opd'], ['duration_of_stay', 'duration'],
        ['duration_of_intensive_unit_stay', 'icu_stay', 'icu_days'], ['outcome', 'disposition'], ['ward'], ['remarks']
    ])
), header_fields AS (
    SELECT *, trim(regexp_replace(lower(raw_name), '[^a-z0-9]+', '_', 'g'), '_') AS normalised_name
    FROM (
        SELECT dataset, file_id, generate_subscripts(fields, 1) AS position, unnest(fields) AS raw_name
        FROM delivered_lines WHERE is_header
    )
), checked AS (
    SELECT *, count(*) OVER (PARTITION BY dataset, file_id, normalised_name) > 1 AS collides FROM header_fields
)
SELECT c.*,
    CASE WHEN NOT bool_or(collides) OVER (PARTITION BY c.dataset, file_id)
            AND rank() OVER (PARTITION BY c.dataset, file_id, names ORDER BY list_position(names, normalised_name)) = 1
        THEN names[1] END AS target
FROM checked c
LEFT JOIN standard s ON s.dataset = c.dataset AND list_contains(s.names, c.normalised_name)
