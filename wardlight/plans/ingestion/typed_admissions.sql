-- Every inpatient record with its columns typed, repeats included.
-- uses: raw_admissions, readings
SELECT * REPLACE (
    (SELECT date FROM readings WHERE text = d_o_a) AS d_o_a,
    (SELECT date FROM readings WHERE text = d_o_d) AS d_o_d,
    (SELECT number FROM readings WHERE text = age) AS age,
    (SELECT code FROM readings WHERE text = gender) AS gender
)
FROM raw_admissions
