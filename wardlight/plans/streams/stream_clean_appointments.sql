-- The stream ends at the table that cleaning everything at once gives.
-- uses: clean_appointments
SELECT * FROM clean_appointments
