SELECT period, revenue_actual, revenue_budget, revenue_var, revenue_var_tenths / 10 AS revenue_var_pct,
       margin_actual_tenths / 10 AS margin_actual_pct, margin_budget_tenths / 10 AS margin_budget_pct,
       margin_actual_pct - margin_budget_pct AS margin_gap_pts,
       ebit_actual, ebit_budget, ebit_var, ebit_var_tenths / 10 AS ebit_var_pct
FROM headline_levels
WHERE level = 'chain'
