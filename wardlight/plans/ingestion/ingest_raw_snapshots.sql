-- Files, records and rejects of each dataset.
-- uses: delivered_records
SELECT dataset,
    (SELECT count(*) FROM delivered_files f WHERE f.dataset = d.dataset) AS files,
    count(accepted) AS records,
    count(*) FILTER (NOT accepted) AS rejected,
    count(*) FILTER (accepted) AS snapshot_rows
FROM (VALUES ('appointments'), ('admissions')) d(dataset)
LEFT JOIN delivered_records USING (dataset)
GROUP BY dataset
