SELECT period, scenario,
       sum((actual + budget) * in_revenue) AS revenue_fact,
       coalesce(sum(amount) FILTER (labelled AND model_group = 'Revenue'), 0) AS revenue_model,
       sum((actual + budget) * in_ebit) AS ebit_fact,
       revenue_model - coalesce(sum(amount) FILTER (
           labelled AND model_group IN ('COGS', 'Store Opex', 'G&A', 'D&A', 'UNMAPPED')), 0) AS ebit_model,
       count(*) FILTER (NOT labelled) AS blank_rows,
       revenue_fact = revenue_model AND ebit_fact = ebit_model AND blank_rows = 0 AS reconciled
FROM (SELECT fact.*, a.pnl_group AS model_group,
             a.account IS NOT NULL AND c.cost_center IS NOT NULL AND d.period IS NOT NULL AS labelled
      FROM fact_measures fact
      LEFT JOIN dim_account a ON fact.account = a.account
      LEFT JOIN dim_costcenter c ON fact.cost_center = c.cost_center
      LEFT JOIN dim_date d ON fact.period = d.period)
GROUP BY period, scenario
