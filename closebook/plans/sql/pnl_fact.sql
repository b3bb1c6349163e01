SELECT period, cost_center, account, pnl_group, signed AS amount, 'Actual' AS scenario
FROM mapped_lines
UNION ALL
SELECT period, cost_center, account, coalesce(pnl_group, 'UNMAPPED'),
       if(pnl_group = 'Revenue', -amount, amount), 'Budget'
FROM budget_long LEFT JOIN chart_rows USING (account)
