-- Where each appointment's gender and neighbourhood lie in the feature vector.
-- uses: model_rows
WITH levels AS (
    SELECT category, level, category || '_' || coalesce(level, 'nan') AS feature,
        7 + row_number() OVER (ORDER BY category, level NULLS LAST) AS place
    FROM (
        SELECT 'gender' AS category, gender AS level FROM model_rows
        UNION
        SELECT 'neighbourhood', neighbourhood FROM model_rows
    )
)
SELECT row_ord, g.place AS gender_index, g.feature AS gender_feature,
    n.place AS neighbourhood_index, n.feature AS neighbourhood_feature,
    8 + (SELECT count(*) FROM levels) AS width
FROM clean_appointments
LEFT JOIN levels g ON g.category = 'gender' AND g.level IS NOT DISTINCT FROM gender
LEFT JOIN levels n ON n.category = 'neighbourhood' AND n.level IS NOT DISTINCT FROM neighbourhood
