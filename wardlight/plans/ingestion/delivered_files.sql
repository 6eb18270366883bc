-- The deliveries of both exports.
SELECT 'appointments' AS dataset, file_id, path, content FROM appointment_files
UNION ALL
SELECT 'admissions', file_id, path, content FROM admission_files
