SELECT 'latest_period' AS check_name, max(period) AS observed, '2026-09' AS expected,
       max(period) IS NOT DISTINCT FROM '2026-09' AS passed
FROM converted_rows
