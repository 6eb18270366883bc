-- The first of each set of equal records, with length of stay and outcome derived.
-- uses: typed_admissions
SELECT stay.*,
    (d_o_d - d_o_a)::BIGINT AS computed_los,
    coalesce(duration.number, computed_los) AS final_los,
    CASE ending.code
        WHEN 'EXPIRY' THEN 'DEATH'
        WHEN 'DISCHARGE' THEN 'DISCHARGED'
        WHEN 'DAMA' THEN 'LEFT_AGAINST_ADVICE'
        WHEN 'LAMA' THEN 'LEFT_AGAINST_ADVICE'
        ELSE ending.code
    END AS outcome_norm
FROM (SELECT min(row_ord) AS row_ord, * EXCLUDE (row_ord, received_at) FROM typed_admissions GROUP BY ALL) stay
LEFT JOIN readings duration ON duration.text = stay.duration_of_stay
LEFT JOIN readings ending ON ending.text = stay.outcome
