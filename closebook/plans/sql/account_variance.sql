SELECT period, cost_center, account, pnl_group,
       sum(actual) AS actual, sum(budget) AS budget, sum(actual) - sum(budget) AS variance
FROM fact_measures
GROUP BY period, cost_center, account, pnl_group
