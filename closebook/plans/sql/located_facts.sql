-- The fact rows that have a period, with the region that they are reported under.
SELECT fact.*, coalesce(region, 'Unknown') AS region
FROM fact_measures fact LEFT JOIN dim_costcenter USING (cost_center)
WHERE period IS NOT NULL
