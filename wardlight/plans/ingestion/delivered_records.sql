-- Each record, whether it is accepted, and a map from standard column to its cell unless that is missing.
-- uses: missing_markers, file_header_audit
WITH headers AS (
    SELECT dataset, file_id, count(*) AS width, bool_or(collides) AS collides FROM file_header_audit GROUP BY ALL
), cells AS (
    SELECT dataset, file_id, line_no, map_from_entries(list((target, fields[position]))) AS cell
    FROM delivered_lines JOIN file_header_audit USING (dataset, file_id)
    WHERE target IS NOT NULL AND fields[position] NOT IN (SELECT marker FROM missing_markers)
    GROUP BY ALL
)
SELECT dataset, file_id, line_no, coalesce(NOT collides AND len(fields) <= width, false) AS accepted, cell
FROM delivered_lines
LEFT JOIN headers USING (dataset, file_id)
LEFT JOIN cells USING (dataset, file_id, line_no)
WHERE NOT is_header
