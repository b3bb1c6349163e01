-- The one chart row that counts for each account.
SELECT account, pnl_group, sub_group, pnl_order
FROM chart_of_accounts JOIN account_spellings USING (account_name)
QUALIFY row_number() OVER (
    PARTITION BY account ORDER BY pnl_order NULLS LAST, pnl_group NULLS LAST, sub_group NULLS LAST) = 1
