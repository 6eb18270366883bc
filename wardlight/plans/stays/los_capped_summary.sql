-- Range, mean and median of the capped stays.
-- uses: capped_stays
SELECT dimension, label, count(*) AS stays, cap,
    min(days) AS min_los, max(days) AS max_los, avg(days) AS mean_los, median(days) AS median_los
FROM capped_stays
GROUP BY ALL
