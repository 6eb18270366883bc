-- No-shows and attenders at or above each lead time, from a threshold above them all.
-- uses: lead_times
SELECT DISTINCT score AS threshold,
    count(*) FILTER (missed) OVER (ORDER BY score DESC) AS tp,
    count(*) FILTER (NOT missed) OVER (ORDER BY score DESC) AS fp,
    tp / nullif(count(*) FILTER (missed) OVER (), 0) AS tpr,
    fp / nullif(count(*) FILTER (NOT missed) OVER (), 0) AS fpr
FROM (
    SELECT score, missed FROM lead_times
    UNION ALL
    SELECT max(score) + 1, NULL FROM lead_times HAVING count(*) > 0
)
