SELECT doc_id, payload_id, coalesce(payload_id IN (SELECT payload_id FROM payload_files), false) AS payload_found,
       coalesce(figures, 0) AS numbers_found, coalesce(unsupported, []) AS suspects, unsupported IS NULL AS passed
FROM commentaries
LEFT JOIN (SELECT doc_id, count(*) AS figures FROM commentary_numbers GROUP BY doc_id) USING (doc_id)
LEFT JOIN (SELECT doc_id, list(DISTINCT value ORDER BY value) AS unsupported
           FROM suspect_figures GROUP BY doc_id) USING (doc_id)
