-- Every converted row with the lowest id and the size of its set of copies.
SELECT *, min(line_id) OVER copies_of_row AS kept_line_id, count(*) OVER copies_of_row AS copies
FROM converted_rows
WINDOW copies_of_row AS (
    PARTITION BY document_no, posting_date, raw_cost_center, account_name, amount_vnd, memo, entered_at)
