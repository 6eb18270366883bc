-- The mean of one normal density per stay, at 100 points of each group's range.
-- uses: capped_stays
WITH grid AS (
    SELECT *, low + (high - low) * (point - 1) / 99 AS los
    FROM (
        SELECT dimension, label, unnest(range(1, 101)) AS point, min(days) AS low, max(days) AS high,
            CASE WHEN min(days) < max(days) THEN stddev_samp(days) * pow(count(*), -0.2) END AS h
        FROM capped_stays
        GROUP BY dimension, label
    )
)
SELECT * REPLACE (if(density < 1e-100, 0, density) AS density)
FROM (
    SELECT dimension, label, point, los, avg(exp(-pow((los - days) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
    FROM grid JOIN capped_stays USING (dimension, label)
    GROUP BY ALL
)
