SELECT period, cost_center, coalesce(actual, 0) AS actual, coalesce(budget, 0) AS budget,
       coalesce(variance, 0) AS variance, coalesce(traced_actual, 0) - coalesce(actual, 0) AS moved,
       coalesce(traced_actual, 0) - coalesce(budget, 0) AS traced_variance
FROM store_variances
FULL JOIN (SELECT line.period, coalesce(suggested_cost_center, cost_center) AS cost_center,
                  sum(signed) AS traced_actual
           FROM mapped_lines line LEFT JOIN unassigned_trace USING (line_id)
           WHERE pnl_group = 'Revenue' AND line.period IS NOT NULL GROUP BY ALL)
USING (period, cost_center)
