SELECT credit.line_id, credit.cost_center, credit.account, credit.amount, credit.period,
       debit.line_id AS original_line_id, debit.period AS original_period,
       (credit.posting_day - debit.posting_day)::INT AS days_apart, credit.period <> debit.period AS crosses_period
FROM mapped_lines credit
LEFT JOIN clean_lines debit
       ON debit.cost_center = credit.cost_center AND debit.account = credit.account
      AND debit.amount = -credit.amount AND debit.posting_day BETWEEN credit.posting_day - 60 AND credit.posting_day
WHERE credit.amount < 0 AND credit.account IS NOT NULL AND credit.posting_day IS NOT NULL AND pnl_group <> 'Revenue'
QUALIFY row_number() OVER (PARTITION BY credit.line_id ORDER BY debit.posting_day DESC, debit.line_id DESC) = 1
