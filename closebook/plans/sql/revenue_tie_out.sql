SELECT period, ledger_revenue, driver_revenue, ledger_revenue - driver_revenue AS gap,
       CASE WHEN driver_revenue IS NULL THEN 'ledger_only'
            WHEN ledger_revenue IS NULL THEN 'drivers_only'
            WHEN abs(gap) < 1 THEN 'tied' ELSE 'untied' END AS status
FROM (SELECT period, coalesce(sum(signed), 0) AS ledger_revenue
      FROM mapped_lines WHERE pnl_group = 'Revenue' GROUP BY period)
FULL JOIN (SELECT period, coalesce(sum(revenue), 0) AS driver_revenue FROM actual_drivers GROUP BY period)
USING (period)
