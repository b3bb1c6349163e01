SELECT line_id, document_no, posting_day, period, cost_center, account, amount, memo, entered_at
FROM clean_lines
