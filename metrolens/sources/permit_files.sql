-- One row per permit file: its period, its arrival, and whether all earlier months of its year have a file.
WITH named AS (
    SELECT file_path, string_split(file_path, '/')[-1] AS name, min(landed_at) AS landed_at
    FROM permit_lines
    GROUP BY file_path
), dated AS (
    SELECT file_path, landed_at, 'monthly' AS grain,
           2000 + TRY_CAST(name[3:4] AS INT) AS year, TRY_CAST(name[5:6] AS INT) AS month_number
    FROM named
    WHERE regexp_full_match(name, 'ma[0-9]{2}(0[1-9]|1[0-2])c\.txt')
    UNION ALL
    SELECT file_path, landed_at, 'annual', TRY_CAST(name[3:6] AS INT), NULL
    FROM named
    WHERE regexp_full_match(name, 'ma[0-9]{4}a\.txt')
)
SELECT *, month_number = dense_rank() OVER (PARTITION BY grain, year ORDER BY month_number) AS unbroken
FROM dated
