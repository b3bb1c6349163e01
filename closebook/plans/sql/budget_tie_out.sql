SELECT cost_center, period, coalesce(sheet, 0) AS sheet_revenue, coalesce(planned, 0) AS planned_revenue,
       sheet_revenue - planned_revenue AS gap
FROM (SELECT cost_center, period, sum(amount) AS sheet
      FROM pnl_fact WHERE scenario = 'Budget' AND pnl_group = 'Revenue' GROUP BY ALL)
FULL JOIN (SELECT store AS cost_center, period, sum(budget_revenue) AS planned FROM budget_drivers GROUP BY ALL)
USING (cost_center, period)
WHERE abs(gap) >= 1
