-- The stays open at the end of 2024-12-31, each following its ward's Kaplan-Meier curve for 14 more days.
-- uses: clean_admissions
WITH known AS (
    SELECT coalesce(ward, 'Unknown') AS ward, least(d_o_d, DATE '2024-12-31') - d_o_a AS days,
        coalesce(d_o_d <= DATE '2024-12-31', false) AS has_ended
    FROM clean_admissions
    WHERE d_o_a <= DATE '2024-12-31' AND coalesce(d_o_d >= d_o_a, true)
), hazards AS (
    SELECT l.ward, l.days, avg((has_ended AND k.days = l.days)::INTEGER) AS hazard
    FROM (SELECT DISTINCT ward, days FROM known) l
    JOIN known k ON k.ward = l.ward AND k.days >= l.days
    GROUP BY l.ward, l.days
), chances AS (
    SELECT o.ward, days_ahead, stays,
        coalesce(product(if(h.days < o.days + days_ahead, 1 - hazard, 1))
            * max(if(h.days = o.days + days_ahead, hazard, 0)), 0) AS chance,
        coalesce(product(1 - hazard), 1) AS remaining
    FROM (SELECT ward, days, count(*) AS stays, unnest(generate_series(1, 14)) AS days_ahead
          FROM known WHERE NOT has_ended GROUP BY ward, days) o
    LEFT JOIN hazards h ON h.ward = o.ward AND h.days > o.days AND h.days <= o.days + days_ahead
    GROUP BY o.ward, o.days, days_ahead, stays
)
SELECT ward, days_ahead, DATE '2024-12-31' + days_ahead::INTEGER AS date, sum(stays)::BIGINT AS open_stays,
    sum(stays * chance) AS expected_discharges, sqrt(sum(stays * chance * (1 - chance))) AS deviation,
    sum(stays * remaining) AS expected_remaining
FROM chances
GROUP BY ward, days_ahead
