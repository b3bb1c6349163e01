SELECT cost_center,
       if(revenue_actual < 0, '-', '') || format('{:,}', abs(round_even(revenue_actual / 1000000, 0)::BIGINT))
           AS revenue_actual,
       if(revenue_budget < 0, '-', '') || format('{:,}', abs(round_even(revenue_budget / 1000000, 0)::BIGINT))
           AS revenue_budget,
       if(revenue_var < 0, '-', '+') || format('{:,}', abs(round_even(revenue_var / 1000000, 0)::BIGINT))
           AS revenue_var,
       if(revenue_var_tenths < 0, '-', '+') || printf('%.1f%%', abs(round_even(revenue_var_tenths, 0)) / 10)
           AS revenue_var_pct,
       if(margin_actual_tenths < 0, '-', '') || printf('%.1f%%', abs(round_even(margin_actual_tenths, 0)) / 10)
           AS margin_actual_pct,
       if(margin_budget_tenths < 0, '-', '') || printf('%.1f%%', abs(round_even(margin_budget_tenths, 0)) / 10)
           AS margin_budget_pct,
       if(ebit_actual < 0, '-', '') || format('{:,}', abs(round_even(ebit_actual / 1000000, 0)::BIGINT))
           AS ebit_actual,
       if(ebit_budget < 0, '-', '') || format('{:,}', abs(round_even(ebit_budget / 1000000, 0)::BIGINT))
           AS ebit_budget,
       if(ebit_var < 0, '-', '+') || format('{:,}', abs(round_even(ebit_var / 1000000, 0)::BIGINT))
           AS ebit_var
FROM headline_levels
WHERE level = 'store' AND period = '2026-09' AND cost_center IS NOT NULL
