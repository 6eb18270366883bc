-- Stays begun per period and admission type.
-- uses: clean_admissions
SELECT grain, period, coalesce(type_of_admission_emergency_opd, 'Unknown') AS admission_type, count(*) AS admissions
FROM (
    SELECT *, unnest(['day', 'month', 'year']) AS grain, left(strftime(d_o_a, '%Y%m%d'), unnest([8, 6, 4])) AS period
    FROM clean_admissions
)
WHERE d_o_a IS NOT NULL
GROUP BY ALL
