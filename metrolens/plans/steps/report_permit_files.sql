-- uses: permit_files
SELECT * EXCLUDE (unbroken)
FROM permit_files
WHERE CASE WHEN grain = 'monthly' THEN year = 2020 ELSE year BETWEEN 2003 AND 2019 END
