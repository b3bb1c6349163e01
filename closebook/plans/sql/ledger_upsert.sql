WITH winners AS (
    SELECT line_id, document_no, posting_date, cost_center, account_name, amount_vnd, memo, entered_at, file_id
    FROM ledger_csv_ingest JOIN csv_files USING (file_id)
    WHERE reject_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY received_at DESC, file_id DESC, record_no DESC) = 1),
repeated AS (SELECT * EXCLUDE (file_id) FROM winners INTERSECT SELECT * FROM gl_raw)
SELECT *, CASE WHEN line_id NOT IN (SELECT line_id FROM gl_raw) THEN 'inserted'
               WHEN line_id IN (SELECT line_id FROM repeated) THEN 'unchanged' ELSE 'updated' END AS action
FROM winners
UNION ALL
SELECT *, NULL, 'unchanged' FROM gl_raw ANTI JOIN winners USING (line_id)
