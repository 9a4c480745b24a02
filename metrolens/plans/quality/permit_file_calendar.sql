-- uses: permit_files, parsed_permit_lines
WITH expected(grain, period_start) AS (
    SELECT 'monthly', unnest(range(DATE '2014-01-01', DATE '2021-01-01', INTERVAL 1 MONTH))::DATE
    UNION ALL
    SELECT 'annual', unnest(range(DATE '2003-01-01', DATE '2020-01-01', INTERVAL 1 YEAR))::DATE
), counted AS (
    SELECT e.grain, period_start, count(DISTINCT f.file_path) AS file_count,
           count(*) FILTER (l.status = 'ok') AS record_count, count(*) FILTER (l.status <> 'ok') AS rejected_count
    FROM expected e
    LEFT JOIN permit_files f ON f.grain = e.grain AND make_date(f.year, coalesce(f.month_number, 1), 1) = period_start
    LEFT JOIN parsed_permit_lines l ON l.file_path = f.file_path
    GROUP BY ALL
)
SELECT *, CASE WHEN file_count = 0 THEN 'missing'
               WHEN min(file_count) OVER (PARTITION BY grain, year(period_start) ORDER BY period_start) = 0
                   THEN 'after_gap'
               ELSE 'used' END AS status
FROM counted
