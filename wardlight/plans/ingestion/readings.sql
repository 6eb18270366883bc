-- Each text of a typed column, read in every way: as a number, a time, a date and a code.
WITH texts AS (
    SELECT unnest([
        scheduledday, appointmentday, age, gender,
        scholarship, hipertension, diabetes, alcoholism, handcap, sms_received
    ]) AS text FROM appointments
    UNION
    SELECT unnest([d_o_a, d_o_d, age, gender, duration_of_stay, duration_of_intensive_unit_stay, outcome])
    FROM admissions
), matches AS (
    SELECT text, bare,
        regexp_extract(bare, '^(\d{4}-\d\d-\d\d)(?:[T ](\d\d):(\d\d):(\d\d)(?:Z|([+-])(\d\d):(\d\d))?)?$',
            ['day', 'h', 'm', 's', 'sign', 'zh', 'zm']) AS t,
        regexp_extract(bare, '^(\d\d?)/(\d\d?)/(\d{4})$', ['a', 'b', 'year']) AS d
    FROM (SELECT text, trim(text, ' ') AS bare FROM texts)
), parts AS (
    SELECT text, bare,
        try_cast(t.day AS DATE) AS iso_day,
        n,
        if(t.sign = '-', -1, 1) * (n[4] * 3600 + n[5] * 60) AS zone_seconds,
        if(bare = t.day, iso_day, try_cast(d.year || '-' || d.b || '-' || d.a AS DATE)) AS day_first,
        if(bare = t.day, iso_day, try_cast(d.year || '-' || d.a || '-' || d.b AS DATE)) AS month_first
    FROM (SELECT *, [coalesce(try_cast(part AS INT), 0) FOR part IN [t.h, t.m, t.s, t.zh, t.zm]] AS n FROM matches)
)
SELECT text,
    CASE WHEN regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(bare AS DOUBLE))
        THEN try_cast(bare AS DOUBLE) END AS number,
    CASE WHEN year(iso_day) BETWEEN 1678 AND 2261 AND n[1] < 24 AND greatest(n[2], n[3], n[5]) < 60
            AND abs(zone_seconds) <= 18 * 3600
        THEN iso_day + to_seconds(n[1] * 3600 + n[2] * 60 + n[3] - zone_seconds) END AS time,
    CASE WHEN year(day_first) BETWEEN 1678 AND 2261 THEN day_first END AS date,
    CASE WHEN year(month_first) BETWEEN 1678 AND 2261 THEN month_first END AS swapped_date,
    upper(replace(regexp_replace(text, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), 'ß', 'SS')) AS code
FROM parts
