-- Word boundaries here know only ASCII, so other letters become x first, except á, which becomes z.
WITH plain AS (
    SELECT doc_id,
           regexp_replace(regexp_replace(translate(text, 'zZáÁ', 'xxzz'), '[^[:ascii:]\PL]|\pM', 'x', 'g'),
                          '[\v\x85\pZ]', ' ', 'g') AS text
    FROM commentaries),
found AS (
    SELECT doc_id, regexp_extract_all(
               regexp_replace(regexp_replace(regexp_replace(text,
                   '\b(ST|HQ)-\d{1,3}\b', ' ', 'g'),
                   '\b\d{1,2}/\d{4}\b|\bthzng\s+\d{1,2}\b', ' ', 'gi'),
                   '\b(19|20)\d{2}\b', ' ', 'g'),
               '-?\d{1,3}(?:\.\d{3})*(?:,\d+)?%?') AS tokens
    FROM plain)
SELECT *, translate(token, ',.%', '.')::DOUBLE AS value
FROM (SELECT doc_id, generate_subscripts(tokens, 1)::INT AS figure_no, unnest(tokens) AS token FROM found)
