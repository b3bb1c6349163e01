SELECT year, quarter, (3 - grouping(sub_group) - grouping(account))::INT AS depth, pnl_group, sub_group, account,
       list_position(['Revenue', 'COGS', 'Store Opex', 'G&A', 'D&A', 'UNMAPPED', 'Below EBIT'], pnl_group)
           AS group_order,
       sum(actual) AS actual, sum(budget) AS budget, sum(actual) - sum(budget) AS variance
FROM fact_measures
JOIN dim_date USING (period)
LEFT JOIN (SELECT account, sub_group FROM dim_account) USING (account)
GROUP BY year, quarter, pnl_group, ROLLUP (sub_group, account)
