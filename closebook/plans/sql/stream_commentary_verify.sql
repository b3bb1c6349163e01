SELECT doc_id, draft.payload_id,
       CASE WHEN NOT payload_found THEN 'waiting' WHEN passed THEN 'passed' ELSE 'rejected' END AS status,
       numbers_found, if(payload_found, len(suspects), NULL) AS suspect_count,
       if(payload_found, greatest(written_at, received_at), NULL) AS decided_at
FROM commentaries draft
LEFT JOIN payload_files USING (payload_id)
JOIN commentary_verify USING (doc_id)
