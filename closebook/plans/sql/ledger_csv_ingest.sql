SELECT file_id, record_no, reject_reason, kept[1]::BIGINT AS line_id, kept[2] AS document_no,
       kept[3] AS posting_date, kept[4] AS cost_center, kept[5] AS account_name, kept[6] AS amount_vnd,
       kept[7] AS memo, kept[8]::TIMESTAMP AS entered_at
FROM (SELECT *,
             CASE WHEN len(fields) <> 8 THEN 'field_count'
                  WHEN regexp_full_match(fields[1], '\d{1,18}') IS NOT TRUE THEN 'line_id'
                  WHEN (try_strptime(fields[8], '%Y-%m-%d %H:%M:%S')::VARCHAR = fields[8]) IS NOT TRUE
                  THEN 'entered_at' END AS reject_reason,
             if(reject_reason IS NULL, fields, NULL) AS kept
      FROM csv_records WHERE feed = 'ledger')
