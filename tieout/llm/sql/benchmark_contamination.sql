WITH texts AS (
    SELECT doc_id, item, coalesce(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), []) AS words
    FROM (SELECT doc_id, NULL AS item, text FROM documents
          UNION ALL
          SELECT NULL, CAST(item_id AS VARCHAR), text FROM benchmark)
), windows AS (
    SELECT item, least(len(words), 10) AS width,
           unnest([array_to_string(words[i : i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM texts
    WHERE doc_id IS NULL AND len(words) > 0
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts WHERE doc_id IS NOT NULL
), runs AS (
    SELECT doc_id, start, width, string_agg(word, ' ') OVER (
               PARTITION BY doc_id, width ORDER BY start ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING) AS phrase
    FROM words, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT doc_id, item, unnest(range(start, start + width)) AS place
          FROM runs JOIN windows USING (width, phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts
LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
