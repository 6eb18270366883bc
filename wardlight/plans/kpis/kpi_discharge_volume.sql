-- Stays ended per period.
-- uses: clean_admissions
SELECT grain, period, count(*) AS discharges
FROM (
    SELECT *, unnest(['day', 'month', 'year']) AS grain, left(strftime(d_o_d, '%Y%m%d'), unnest([8, 6, 4])) AS period
    FROM clean_admissions
)
WHERE d_o_d IS NOT NULL
GROUP BY ALL
