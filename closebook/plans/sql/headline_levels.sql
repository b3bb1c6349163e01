-- The headline figures per period for the chain, each region and each cost center.
-- Ratios are in tenths of a percent and are taken between whole hundredths, so that a tie is exact.
SELECT period, region, cost_center,
       CASE grouping(region, cost_center) WHEN 3 THEN 'chain' WHEN 1 THEN 'region' ELSE 'store' END AS level,
       sum(actual * in_revenue) AS revenue_actual, sum(budget * in_revenue) AS revenue_budget,
       sum(actual * in_ebit) AS ebit_actual, sum(budget * in_ebit) AS ebit_budget,
       revenue_actual - revenue_budget AS revenue_var, ebit_actual - ebit_budget AS ebit_var,
       (100000 * revenue_var)::HUGEINT / nullif(100 * revenue_budget, 0)::HUGEINT AS revenue_var_tenths,
       (100000 * ebit_var)::HUGEINT / nullif(100 * ebit_budget, 0)::HUGEINT AS ebit_var_tenths,
       (100000 * sum(actual * in_gross_profit))::HUGEINT / nullif(100 * revenue_actual, 0)::HUGEINT
           AS margin_actual_tenths,
       (100000 * sum(budget * in_gross_profit))::HUGEINT / nullif(100 * revenue_budget, 0)::HUGEINT
           AS margin_budget_tenths
FROM located_facts
GROUP BY GROUPING SETS ((period), (period, region), (period, cost_center))
