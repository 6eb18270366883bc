-- The inpatient export with missing cells as nulls.
-- uses: missing_markers
SELECT row_ord, received_at,
    CASE WHEN NOT list_contains(markers, COLUMNS(* EXCLUDE (row_ord, received_at, markers)))
        THEN COLUMNS(* EXCLUDE (row_ord, received_at, markers)) END
FROM (SELECT *, (SELECT list(marker) FROM missing_markers) AS markers FROM admissions)
