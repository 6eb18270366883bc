-- Runs of a patient's bookings with equal attributes, each null taking the latest earlier value.
-- uses: clean_appointments
WITH counted AS (
    SELECT * FROM clean_appointments
    WHERE patientid IS NOT NULL AND scheduledday IS NOT NULL
    QUALIFY row_ord = min(row_ord) OVER (PARTITION BY patientid, scheduledday)
), filled AS (
    SELECT patientid AS patient_key, scheduledday, last_value(
        COLUMNS(['gender', 'neighbourhood', 'scholarship', 'hypertension', 'diabetes', 'alcoholism', 'handcap'])
        IGNORE NULLS
    ) OVER (PARTITION BY patientid ORDER BY scheduledday)
    FROM counted
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY patient_key ORDER BY scheduledday) - row_number() OVER (
        PARTITION BY patient_key, gender, neighbourhood, scholarship, hypertension, diabetes, alcoholism, handcap
        ORDER BY scheduledday
    ) AS run
    FROM filled
), runs AS (
    SELECT * EXCLUDE (scheduledday), min(scheduledday) AS valid_from, count(*) AS bookings FROM placed GROUP BY ALL
)
SELECT patient_key, row_number() OVER in_order AS version, valid_from, lead(valid_from) OVER in_order AS valid_to,
    * EXCLUDE (patient_key, valid_from, run)
FROM runs
WINDOW in_order AS (PARTITION BY patient_key ORDER BY valid_from)
