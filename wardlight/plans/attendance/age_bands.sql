-- The age bands, each from its low age to just below its high one.
FROM (VALUES
    ('0-11', 0, 12), ('12-17', 12, 18), ('18-29', 18, 30), ('30-44', 30, 45),
    ('45-59', 45, 60), ('60-74', 60, 75), ('75-89', 75, 90), ('90+', 90, 120)
) bands(band, low, high)
