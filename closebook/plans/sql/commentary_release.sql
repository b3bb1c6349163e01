SELECT payload.payload_id, unit_code, count(doc_id) AS drafts, count(*) FILTER (NOT passed) AS rejected_drafts,
       first(doc_id ORDER BY written_at DESC, doc_id DESC) FILTER (passed AND numbers_found > 0) AS released_doc_id,
       first(text ORDER BY written_at DESC, doc_id DESC) FILTER (passed AND numbers_found > 0) AS released_text,
       CASE WHEN released_doc_id IS NOT NULL THEN 'released' WHEN drafts = 0 THEN 'no_draft'
            ELSE 'blocked' END AS status
FROM payload_files payload
LEFT JOIN commentaries USING (payload_id)
LEFT JOIN commentary_verify USING (doc_id)
GROUP BY payload.payload_id, unit_code
