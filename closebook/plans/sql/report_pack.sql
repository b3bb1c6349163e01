SELECT report, period, count(*) AS report_rows,
       coalesce(sum(actual), 0) AS actual_total, coalesce(sum(budget), 0) AS budget_total
FROM (SELECT 'pnl_statement' AS report, period, actual, budget FROM pnl_statement
      UNION ALL SELECT 'account_variance', period, actual, budget FROM account_variance
      UNION ALL SELECT 'store_variance_ranking', period, actual, budget FROM store_variance_ranking
      UNION ALL SELECT 'account_drilldown', year || '-' || quarter, actual, budget FROM account_drilldown
      UNION ALL SELECT 'headline_kpis', period, ebit_actual, ebit_budget FROM headline_kpis
      UNION ALL SELECT 'measures_rollup', period, ebit_actual, ebit_budget FROM measures_rollup
      UNION ALL SELECT 'ytd_and_outlook', period, ytd_actual, ytd_budget FROM ytd_and_outlook
      UNION ALL SELECT 'warehouse_slice', period, amount, NULL FROM warehouse_slice)
WHERE EXISTS (SELECT * FROM warehouse_build)
GROUP BY report, period
