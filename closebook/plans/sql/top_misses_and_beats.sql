SELECT period, 'miss' AS side, row_number() OVER (PARTITION BY period ORDER BY var_m, cost_center)::INT AS side_rank,
       cost_center, var_m
FROM store_variances QUALIFY side_rank <= 3
UNION ALL
SELECT period, 'beat', row_number() OVER (PARTITION BY period ORDER BY var_m DESC, cost_center DESC)::INT AS side_rank,
       cost_center, var_m
FROM store_variances QUALIFY side_rank <= 3
