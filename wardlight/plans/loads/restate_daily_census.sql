-- The census over both loads, beside that of the first load alone.
-- uses: fact_daily_census
WITH first_load AS (
    SELECT strftime(d_o_a, '%Y%m%d')::BIGINT AS began, strftime(d_o_d, '%Y%m%d')::BIGINT AS ended
    FROM (
        SELECT DISTINCT * EXCLUDE (row_ord, received_at) FROM typed_admissions
        WHERE received_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
    )
), compared AS (
    SELECT *,
        CASE WHEN date_key >= (SELECT min(least(began, ended)) FROM first_load)
                AND date_key <= (SELECT max(greatest(began, ended)) FROM first_load)
            THEN (SELECT count(*) FROM first_load WHERE began <= date_key)
                - (SELECT count(*) FROM first_load WHERE ended <= date_key)
        END AS previous_beds
    FROM fact_daily_census
)
SELECT *,
    CASE previous_beds = occupied_beds WHEN true THEN 'kept' WHEN false THEN 'replaced' ELSE 'inserted' END AS action
FROM compared
