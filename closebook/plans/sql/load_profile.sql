SELECT count(*) FILTER (scenario = 'Actual') AS actual_rows,
       count(*) FILTER (scenario = 'Budget') AS budget_rows,
       count(*) FILTER (scenario = 'Actual' AND pnl_group = 'UNMAPPED') AS unmapped_rows,
       count(DISTINCT period) FILTER (scenario = 'Actual') AS periods,
       count(DISTINCT account) FILTER (scenario = 'Actual') AS accounts,
       max(period) FILTER (scenario = 'Actual') AS latest_period,
       coalesce(sum(actual), 0) AS actual_total,
       coalesce(sum(budget), 0) AS budget_total,
       count(DISTINCT cost_center) FILTER (scenario = 'Actual') AS cost_centers
FROM fact_measures
