WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
numbered AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number FROM split),
keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM numbered),
shared AS (
    SELECT line_key, min(doc_id) AS first_id FROM keyed WHERE line_key <> ''
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(first_id) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (first_id IS NULL), '')) AS kept_sha256,
       count(DISTINCT line_key) FILTER (first_id = doc_id) AS n_first
FROM keyed LEFT JOIN shared USING (line_key)
GROUP BY doc_id
