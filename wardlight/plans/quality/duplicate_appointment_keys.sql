-- Pairs of ids with several records.
-- uses: raw_appointments
SELECT min(row_ord) AS kept_row_ord, patientid, appointmentid,
    count(*) AS copies,
    count(DISTINCT [*COLUMNS(* EXCLUDE (row_ord, received_at))]) AS versions,
    count(DISTINCT no_show) FILTER (no_show IN ('Yes', 'No')) = 2 AS outcome_conflict
FROM raw_appointments
GROUP BY patientid, appointmentid
HAVING copies > 1
