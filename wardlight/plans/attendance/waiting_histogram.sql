-- Attended and missed appointments in 49 equal bins of waiting days.
-- uses: clean_appointments
WITH bins AS (
    SELECT unnest(range(1, 50)) AS bin, min(waitingdays) AS low, max(waitingdays) - min(waitingdays) AS span
    FROM clean_appointments
    HAVING count(waitingdays) > 0
)
SELECT bin, low + span * (bin - 1) / 49 AS bin_low, low + span * bin / 49 AS bin_high,
    count(row_ord) FILTER (no_show_flag IS DISTINCT FROM 1) AS attended,
    count(row_ord) FILTER (no_show_flag = 1) AS no_shows
FROM bins
LEFT JOIN clean_appointments
    ON (waitingdays - low) * 49 >= span * (bin - 1) AND ((waitingdays - low) * 49 < span * bin OR bin = 49)
GROUP BY ALL
