-- Every record after the header of every delivered CSV file, as a list of fields.
SELECT file_id, feed, received_at, record_no,
       [nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(',' || record, ',((?:"[^"]*"|[^,"])*)', 1)] AS fields
FROM (SELECT *, unnest(records) AS record, (generate_subscripts(records, 1) - 1)::INT AS record_no
      FROM (SELECT file_id, feed, received_at,
                   regexp_extract_all(ltrim(content, chr(65279)), '(?:"[^"]*"|[^"\r\n])+') AS records
            FROM csv_files))
WHERE record_no > 0
