-- Rows, duplicates and missingness of each dataset, before and after cleaning.
-- uses: missing_by_column
WITH distinct_rows(dataset, stage, kept) AS (
    SELECT 'appointments', 'raw', count(*) FROM (SELECT DISTINCT patientid, appointmentid FROM raw_appointments)
    UNION ALL
    SELECT 'admissions', 'raw', count(*) FROM (SELECT DISTINCT * EXCLUDE (row_ord, received_at) FROM raw_admissions)
    UNION ALL
    SELECT 'appointments', 'clean', count(*) FROM (SELECT DISTINCT * EXCLUDE (row_ord) FROM clean_appointments)
    UNION ALL
    SELECT 'admissions', 'clean', count(*) FROM (SELECT DISTINCT * EXCLUDE (row_ord) FROM clean_admissions)
), layers AS (
    SELECT dataset, stage, row_count, kept, coalesce(100 * sum(null_count) / nullif(sum(row_count), 0), 0) AS missing
    FROM missing_by_column JOIN distinct_rows USING (dataset, stage)
    GROUP BY ALL
)
SELECT dataset,
    unnest(if(stage = 'raw',
        ['Rows_Raw', 'Duplicates_Raw', 'AvgMissing_BeforePct'],
        ['Rows_Clean', 'Duplicates_Clean', 'AvgMissing_AfterPct'])) AS metric,
    unnest([row_count, row_count - kept, missing]::DOUBLE[]) AS value
FROM layers
