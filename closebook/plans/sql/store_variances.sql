-- Revenue against budget per period and cost center.
SELECT period, region, cost_center, sum(actual) AS actual, sum(budget) AS budget,
       sum(actual) - sum(budget) AS variance, round_even(variance / 1000000, 0)::BIGINT AS var_m
FROM located_facts
WHERE pnl_group = 'Revenue' AND cost_center IS NOT NULL
GROUP BY period, region, cost_center
