WITH months AS (SELECT DISTINCT period, (left(period, 4)::INT - 1) || right(period, 3) AS prior FROM clean_lines),
pairs AS (
    SELECT months.period, region, store_code,
           coalesce(sum(signed) FILTER (line.period = months.period), 0) AS now,
           coalesce(sum(signed) FILTER (line.period = prior), 0) AS before
    FROM months
    JOIN mapped_lines line ON line.period IN (months.period, prior) AND pnl_group = 'Revenue'
    JOIN store_master ON store_code = cost_center
    WHERE prior IN (SELECT period FROM months)
    GROUP BY ALL)
SELECT period, region, sum(now) AS revenue, sum(before) AS prior_revenue,
       count(*) FILTER (now > 0 AND before > 0) AS comparable_stores,
       sum(if(now > 0 AND before > 0, now, 0)) AS comparable_revenue,
       sum(if(now > 0 AND before > 0, before, 0)) AS comparable_prior,
       100 * (revenue - prior_revenue) / nullif(prior_revenue, 0) AS growth_pct,
       100 * (comparable_revenue - comparable_prior) / nullif(comparable_prior, 0) AS comparable_growth_pct
FROM pairs
GROUP BY period, region
