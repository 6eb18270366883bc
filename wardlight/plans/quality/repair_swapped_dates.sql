-- Records whose duration fits their dates only when those are read month first.
-- uses: readings
SELECT row_ord, a.date AS read_d_o_a, d.date AS read_d_o_d,
    a.swapped_date AS repaired_d_o_a, d.swapped_date AS repaired_d_o_d
FROM admissions
JOIN readings a ON a.text = d_o_a
JOIN readings d ON d.text = d_o_d
JOIN readings days ON days.text = duration_of_stay
WHERE days.number = d.swapped_date - a.swapped_date + 1 AND days.number IS DISTINCT FROM d.date - a.date + 1
