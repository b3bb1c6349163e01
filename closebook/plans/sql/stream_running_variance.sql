SELECT period, cost_center, lines, revenue_actual, revenue_budget, revenue_var,
       ebit_actual, ebit_budget, ebit_var, last_entered_at
FROM headline_levels
JOIN (SELECT period, cost_center, count(*) AS lines, max(entered_at) AS last_entered_at
      FROM clean_lines GROUP BY ALL) USING (period, cost_center)
