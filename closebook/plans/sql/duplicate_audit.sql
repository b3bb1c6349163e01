SELECT line_id, kept_line_id, copies, period, cost_center, account, amount
FROM copy_sets
WHERE line_id <> kept_line_id
