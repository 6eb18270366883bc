-- The ledger: records, loaded rows and rejects of every file.
-- uses: delivered_records
SELECT dataset, file_id, path,
    count(accepted) AS records, count(*) FILTER (accepted) AS loaded, count(*) FILTER (NOT accepted) AS rejected
FROM delivered_files LEFT JOIN delivered_records USING (dataset, file_id)
GROUP BY ALL
