-- Each non-empty line of each delivery with its unquoted fields, which are null if it is malformed.
-- uses: delivered_files
WITH split AS (
    SELECT dataset, file_id, string_split_regex(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM delivered_files
), numbered AS (
    SELECT dataset, file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split
)
SELECT dataset, file_id, line_no::BIGINT AS line_no,
    line_no = min(line_no) OVER (PARTITION BY dataset, file_id) AS is_header,
    CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
        if(starts_with(field, '"'), replace(field[2:-3], '""', '"'), field[:-2])
        FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),')
    ] END AS fields
FROM numbered
WHERE line <> ''
