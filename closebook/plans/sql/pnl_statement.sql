SELECT period, line_order, pnl_group,
       sum(actual) AS actual, sum(budget) AS budget, sum(actual) - sum(budget) AS variance
FROM (SELECT period, unnest([1, 2, 3, 4, 5, 6, 7]) AS line_order,
             unnest(['Revenue', 'COGS', 'Store Opex', 'G&A', 'UNMAPPED', 'D&A', 'Below EBIT']) AS pnl_group
      FROM dim_date)
LEFT JOIN fact_measures USING (period, pnl_group)
GROUP BY period, line_order, pnl_group
