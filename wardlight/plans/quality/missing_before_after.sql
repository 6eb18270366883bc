-- The two missingness metrics of each dataset side by side.
-- uses: quality_report
SELECT dataset,
    max(value) FILTER (metric = 'AvgMissing_BeforePct') AS before_pct,
    max(value) FILTER (metric = 'AvgMissing_AfterPct') AS after_pct
FROM quality_report
GROUP BY dataset
