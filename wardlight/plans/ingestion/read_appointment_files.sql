-- The accepted records of the appointment files.
-- uses: delivered_records
SELECT file_id, line_no,
    cell['patientid'] AS patientid, cell['appointmentid'] AS appointmentid, cell['gender'] AS gender,
    cell['scheduledday'] AS scheduledday, cell['appointmentday'] AS appointmentday, cell['age'] AS age,
    cell['neighbourhood'] AS neighbourhood, cell['scholarship'] AS scholarship, cell['hypertension'] AS hypertension,
    cell['diabetes'] AS diabetes, cell['alcoholism'] AS alcoholism, cell['handcap'] AS handcap,
    cell['sms_received'] AS sms_received, cell['no_show'] AS no_show
FROM delivered_records
WHERE dataset = 'appointments' AND accepted
