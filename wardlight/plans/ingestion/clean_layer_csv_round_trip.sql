-- Writing the clean admissions as CSV and reading them back changes nothing.
-- uses: clean_admissions
SELECT * FROM clean_admissions
