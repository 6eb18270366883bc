-- The area under the curve by the rank-sum formula, overall and per neighbourhood.
-- uses: lead_times
WITH scoped AS (
    SELECT unnest(['all', 'neighbourhood']) AS scope, unnest(['all', neighbourhood]) AS label, missed, score
    FROM lead_times
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY scope, label ORDER BY score)
        + (count(*) OVER (PARTITION BY scope, label, score) - 1) / 2 AS midrank
    FROM scoped
    UNION ALL BY NAME
    SELECT 'all' AS scope, 'all' AS label
)
SELECT scope, label, count(*) FILTER (missed) AS no_shows, count(*) FILTER (NOT missed) AS attenders,
    (sum(midrank) FILTER (missed) - no_shows * (no_shows + 1) / 2) / nullif(no_shows * attenders, 0) AS auc
FROM ranked
GROUP BY scope, label
