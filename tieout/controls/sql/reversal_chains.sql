WITH RECURSIVE lines AS (
    SELECT ru, document_number, reversed_with, p_amount FROM $postings WHERE ru || document_number IS NOT NULL
), documents AS (
    SELECT ru, document_number, coalesce(sum(p_amount), 0) AS document_amount FROM lines GROUP BY ALL
), mentions AS (
    SELECT l.ru, l.document_number, d.document_number AS found
    FROM lines l
    LEFT JOIN documents d ON d.ru = l.ru AND d.document_number = l.reversed_with
    WHERE l.reversed_with IS NOT NULL
), links AS (
    SELECT ru, document_number AS a, coalesce(found, document_number) AS b FROM mentions
    UNION
    SELECT ru, found, document_number FROM mentions WHERE found IS NOT NULL
), reach AS (
    SELECT ru, a, a AS b FROM links
    UNION
    SELECT r.ru, r.a, l.b FROM reach r JOIN links l ON l.ru = r.ru AND l.a = r.b
)
SELECT r.ru, r.a AS document_number, min(r.b) AS chain_id, count(*) AS chain_size,
       sum(d.document_amount) FILTER (r.a = r.b) AS document_amount, sum(d.document_amount) AS chain_amount,
       EXISTS (FROM mentions m WHERE m.ru = r.ru AND m.document_number = r.a AND m.found IS NULL) AS dangling
FROM reach r
JOIN documents d ON d.ru = r.ru AND d.document_number = r.b
GROUP BY r.ru, r.a
