-- Sets of records that are equal once typed.
-- uses: typed_admissions
WITH spelt AS (SELECT row_ord, [*COLUMNS(* EXCLUDE (row_ord, received_at))] AS spelling FROM raw_admissions)
SELECT kept_row_ord, last_row_ord, mrd_no, copies, spellings
FROM (
    SELECT t.* EXCLUDE (row_ord, received_at), min(row_ord) AS kept_row_ord, max(row_ord) AS last_row_ord,
        count(*) AS copies, count(DISTINCT spelling) AS spellings
    FROM typed_admissions t JOIN spelt USING (row_ord)
    GROUP BY ALL
)
WHERE copies > 1
