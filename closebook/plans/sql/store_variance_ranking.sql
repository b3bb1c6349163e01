SELECT period, cost_center, store_name, actual, budget, variance,
       row_number() OVER (PARTITION BY period ORDER BY variance, cost_center)::INT AS store_rank
FROM store_variances LEFT JOIN dim_costcenter USING (cost_center)
