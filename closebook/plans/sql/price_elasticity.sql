SELECT category, count(*) AS observations, count(DISTINCT store) AS stores,
       sum(x * y) / nullif(sum(x * x), 0) AS elasticity,
       sum(x * y) ** 2 / nullif(sum(x * x) * sum(y * y), 0) AS r_squared
FROM (SELECT category, store,
             if(count(DISTINCT avg_price) OVER series > 1, ln(avg_price) - avg(ln(avg_price)) OVER series, 0) AS x,
             if(count(DISTINCT units) OVER series > 1, ln(units) - avg(ln(units)) OVER series, 0) AS y
      FROM actual_drivers WHERE units > 0 AND avg_price > 0
      WINDOW series AS (PARTITION BY store, category))
GROUP BY category
