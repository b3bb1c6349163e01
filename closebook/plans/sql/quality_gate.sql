WITH checks(check_no, check_name, observed, expected) AS (
    SELECT 1, 'revenue_tie_out', coalesce(sum(abs(gap)), 0), 0 FROM revenue_tie_out
    UNION ALL
    SELECT 2, 'actual_row_count', count(*), (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (line_id) FROM gl_raw))
    FROM pnl_fact WHERE scenario = 'Actual'
    UNION ALL
    SELECT 3, 'period_not_null', count(*), 0 FROM pnl_fact WHERE scenario = 'Actual' AND period IS NULL
    UNION ALL
    SELECT 4, 'group_not_null', count(*), 0 FROM pnl_fact WHERE pnl_group IS NULL
    UNION ALL
    SELECT 5, 'budget_complete', count(*), 0
    FROM (SELECT 1 FROM pnl_fact
          WHERE scenario = 'Budget' AND period LIKE '2026%' AND cost_center IS NOT NULL AND account IS NOT NULL
          GROUP BY cost_center, account HAVING count(DISTINCT period) <> 12)
    UNION ALL
    SELECT 6, 'cost_center_not_null', count(*), 0 FROM pnl_fact WHERE cost_center IS NULL)
SELECT *, bool_and(passed) OVER () AS gate_open
FROM (SELECT check_no, check_name, observed::DECIMAL(38, 2) AS observed, expected::DECIMAL(38, 2) AS expected,
             if(check_no = 1, observed < 1, observed = expected) AS passed
      FROM checks)
