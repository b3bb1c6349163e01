-- The clean lines with their P&L group and signed amount.
SELECT line.*,
       chart.account IS NOT NULL AS in_chart,
       coalesce(chart.pnl_group, 'UNMAPPED') AS pnl_group,
       if(chart.pnl_group = 'Revenue', -amount, amount) AS signed
FROM clean_lines line LEFT JOIN chart_rows chart ON line.account = chart.account
