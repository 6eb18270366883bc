-- Confusion counts and metrics with each wait as the cut-off.
-- uses: clean_appointments
WITH counted AS (
    SELECT waitingdays, no_show_flag = 1 AS missed FROM clean_appointments
    WHERE waitingdays IS NOT NULL AND missed IS NOT NULL
), confusion AS (
    SELECT threshold,
        (SELECT count(*) FROM counted WHERE waitingdays < threshold AND NOT missed) AS tn,
        (SELECT count(*) FROM counted WHERE waitingdays >= threshold AND NOT missed) AS fp,
        (SELECT count(*) FROM counted WHERE waitingdays < threshold AND missed) AS fn,
        (SELECT count(*) FROM counted WHERE waitingdays >= threshold AND missed) AS tp
    FROM (SELECT DISTINCT waitingdays AS threshold FROM counted)
)
SELECT *, (tp + tn) / (tn + fp + fn + tp) AS accuracy,
    tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall
FROM confusion
