-- The first record of each pair of ids.
-- uses: typed_appointments
SELECT * EXCLUDE (received_at) FROM typed_appointments
WHERE row_ord IN (SELECT min(row_ord) FROM typed_appointments GROUP BY patientid, appointmentid)
