-- uses: permit_files
SELECT * EXCLUDE (unbroken) FROM permit_files WHERE unbroken
