SELECT period, cost_center, account, pnl_group, signed AS amount, 'Actual' AS scenario, document_no, entered_at
FROM mapped_lines
