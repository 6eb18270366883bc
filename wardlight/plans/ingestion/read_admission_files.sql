-- The accepted records of the admission files.
-- uses: delivered_records
SELECT file_id, line_no,
    cell['sno'] AS sno, cell['mrd_no'] AS mrd_no, cell['d_o_a'] AS d_o_a, cell['d_o_d'] AS d_o_d,
    cell['age'] AS age, cell['gender'] AS gender,
    cell['type_of_admission_emergency_opd'] AS type_of_admission_emergency_opd,
    cell['duration_of_stay'] AS duration_of_stay,
    cell['duration_of_intensive_unit_stay'] AS duration_of_intensive_unit_stay,
    cell['outcome'] AS outcome, cell['ward'] AS ward, cell['remarks'] AS remarks
FROM delivered_records
WHERE dataset = 'admissions' AND accepted
