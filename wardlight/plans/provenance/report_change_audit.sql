-- Each archived report compared with its site's previous version.
SELECT path, site, file, lag(path) OVER versions AS previous_path, sha256(content) AS sha256,
    CASE content = lag(content) OVER versions WHEN true THEN 'same' WHEN false THEN 'changed' ELSE 'first' END AS status
FROM (SELECT *, split_part(path, '/', 1) AS site, split_part(path, '/', -1) AS file FROM report_files)
WHERE split_part(path, '/', -2) = 'figures' AND file GLOB 'RQ*_Fig*.pdf'
    OR split_part(path, '/', -2) = 'tables' AND (file GLOB 'RQ*_Table*.xlsx' OR file GLOB 'RQ*_Table*.csv')
WINDOW versions AS (PARTITION BY site, file ORDER BY modified_at, path)
