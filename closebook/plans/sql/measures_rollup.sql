SELECT grouping(period) = 1 AS all_periods, grouping(region) = 1 AS all_regions,
       grouping(format) = 1 AS all_formats, period, region, format, count(*) AS fact_rows,
       sum(actual * in_revenue) AS revenue_actual, sum(budget * in_revenue) AS revenue_budget,
       sum(actual * in_ebit) AS ebit_actual, sum(budget * in_ebit) AS ebit_budget
FROM fact_measures LEFT JOIN dim_costcenter USING (cost_center)
GROUP BY CUBE (period, region, format)
HAVING count(*) > 0
