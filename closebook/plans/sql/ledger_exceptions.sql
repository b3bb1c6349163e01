SELECT line_id, reason, document_no, raw_value, amount
FROM mapped_lines,
     LATERAL (VALUES ('bad_date', posting_day IS NULL, posting_date),
                     ('after_close', period > '2026-09', posting_date),
                     ('bad_amount', amount IS NULL, amount_vnd),
                     ('no_account', coalesce(account, '') = '', account_name),
                     ('unmapped_account', account <> '' AND pnl_group = 'UNMAPPED', account_name),
                     ('no_cost_center', cost_center = 'UNASSIGNED', raw_cost_center)) test(reason, applies, raw_value)
WHERE applies
