-- Each numeric feature less its mean, over its population deviation, both from the model rows.
-- uses: model_rows
WITH cells AS (
    SELECT row_ord, feature, value, row_ord IN (SELECT row_ord FROM model_rows) AS fitting
    FROM (SELECT * REPLACE (waitingdays::DOUBLE AS waitingdays) FROM clean_appointments)
    UNPIVOT INCLUDE NULLS (
        value FOR feature IN (waitingdays, age, scholarship, sms_received, hypertension, diabetes, alcoholism, handcap)
    )
), scales AS (
    SELECT feature, avg(value) AS mean, if(min(value) = max(value), 1, stddev_pop(value)) AS deviation
    FROM cells WHERE fitting GROUP BY feature
)
FROM (SELECT row_ord, feature, coalesce((value - mean) / deviation, 0) AS z FROM cells LEFT JOIN scales USING (feature))
PIVOT (
    first(z) FOR feature IN (
        'waitingdays', 'age', 'scholarship', 'sms_received', 'hypertension', 'diabetes', 'alcoholism', 'handcap'
    )
)
