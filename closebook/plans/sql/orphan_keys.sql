SELECT dimension, key_value,
       count(*) FILTER (scenario = 'Actual') AS actual_rows, count(*) FILTER (scenario = 'Budget') AS budget_rows,
       sum(actual) AS actual, sum(budget) AS budget
FROM (SELECT 'cost_center' AS dimension, cost_center AS key_value, *
      FROM fact_measures ANTI JOIN dim_costcenter USING (cost_center)
      UNION ALL
      SELECT 'account', account, * FROM fact_measures ANTI JOIN chart_rows USING (account))
WHERE key_value IS NOT NULL
GROUP BY dimension, key_value
