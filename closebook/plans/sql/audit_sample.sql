WITH walked AS (
    SELECT *, sum(abs(amount)) OVER (PARTITION BY period ORDER BY line_id) AS cumulative_amount,
           sum(abs(amount)) OVER (PARTITION BY period) AS period_total
    FROM clean_lines WHERE period IS NOT NULL AND amount <> 0),
points AS (
    SELECT period, (2 * unnest(range(1, 101)) - 1) * period_total AS point_times_200
    FROM (SELECT DISTINCT period, period_total FROM walked))
SELECT line_id, walked.period, document_no, cost_center, account, amount, cumulative_amount, count(*)::INT AS hits
FROM points ASOF JOIN walked ON points.period = walked.period AND point_times_200 <= 200 * cumulative_amount
GROUP BY ALL
