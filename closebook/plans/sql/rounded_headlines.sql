-- The headline figures in whole millions and in percent to one decimal.
SELECT level, period, region, cost_center,
       round_even(revenue_actual / 1000000, 0)::BIGINT AS revenue_actual_m,
       round_even(revenue_budget / 1000000, 0)::BIGINT AS revenue_budget_m,
       round_even(revenue_var / 1000000, 0)::BIGINT AS revenue_var_m,
       round_even(revenue_var_tenths, 0) / 10 AS revenue_var_pct,
       round_even(margin_actual_tenths, 0) / 10 AS margin_actual_pct,
       round_even(margin_budget_tenths, 0) / 10 AS margin_budget_pct,
       round_even(ebit_actual / 1000000, 0)::BIGINT AS ebit_actual_m,
       round_even(ebit_budget / 1000000, 0)::BIGINT AS ebit_budget_m,
       round_even(ebit_var / 1000000, 0)::BIGINT AS ebit_var_m,
       round_even(ebit_var_tenths, 0) / 10 AS ebit_var_pct
FROM headline_levels
