-- The quoted figures that are not close to any number of their payload.
SELECT doc_id, figure_no, payload_id, token, value
FROM commentary_numbers quoted JOIN commentaries draft USING (doc_id)
WHERE NOT EXISTS (SELECT 1 FROM payload_allowed_numbers allowed
                  WHERE allowed.payload_id = draft.payload_id AND abs(allowed.value - quoted.value) <= 0.15)
