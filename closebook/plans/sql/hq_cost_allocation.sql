WITH results AS (
    SELECT period, cost_center, sum(actual * in_revenue) AS revenue, sum(actual * in_ebit) AS ebit_before
    FROM fact_measures WHERE scenario = 'Actual' AND period IS NOT NULL GROUP BY period, cost_center),
shares AS (
    SELECT *, coalesce(office, 0) AS pool, (100 * sum(revenue) OVER (PARTITION BY period))::HUGEINT AS all_revenue,
           pool * (100 * revenue)::HUGEINT // all_revenue AS cut,
           abs(pool * (100 * revenue)::HUGEINT % all_revenue) AS lost
    FROM results
    LEFT JOIN (SELECT period, (100 * (revenue - ebit_before))::HUGEINT AS office
               FROM results WHERE cost_center = 'HQ') USING (period)
    WHERE cost_center NOT IN ('HQ', 'UNASSIGNED') AND revenue > 0),
settled AS (
    SELECT *, row_number() OVER (PARTITION BY period ORDER BY lost DESC, cost_center)
              <= abs(pool - sum(cut) OVER (PARTITION BY period)) AS topped_up
    FROM shares)
SELECT period, cost_center, revenue, ebit_before,
       ((cut + if(topped_up, sign(pool), 0))::DECIMAL(35, 0) * 0.01)::DECIMAL(38, 2) AS allocated,
       ebit_before - allocated AS ebit_after
FROM settled
