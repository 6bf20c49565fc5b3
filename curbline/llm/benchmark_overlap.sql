WITH texts AS (
    SELECT
        * EXCLUDE (text),
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT false AS is_item, doc_id, text FROM documents
        UNION ALL BY NAME
        SELECT true AS is_item, item_id::VARCHAR AS item_id, text FROM benchmark
    )
), windows AS (
    SELECT
        item_id,
        unnest([words[n:n + 9] FOR n IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM texts
    WHERE is_item AND len(words) > 0
), places AS (
    SELECT
        doc_id,
        word_no,
        list(word) OVER (
            PARTITION BY doc_id ORDER BY word_no ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
        ) AS ahead
    FROM (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS word_no
        FROM texts
        WHERE NOT is_item
    )
), phrases AS (
    SELECT doc_id, word_no, ahead[1:unnest(sizes)] AS phrase
    FROM (SELECT *, (SELECT list(DISTINCT len(phrase)) FROM windows) AS sizes FROM places)
), hits AS (
    SELECT doc_id, item_id, unnest(range(word_no, word_no + len(phrase))) AS hit
    FROM phrases JOIN windows USING (phrase)
)
SELECT
    doc_id,
    n_words,
    count(DISTINCT hit) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(hit) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE NOT is_item)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
