SELECT period, year(start)::INT AS year, month(start)::INT AS month, strftime(start, '%b') AS month_name,
       'Q' || quarter(start) AS quarter
FROM (SELECT DISTINCT period, (period || '-01')::DATE AS start FROM pnl_fact WHERE period IS NOT NULL)
