-- Per document, the words and the items of all places where a 13-word window of a benchmark item occurs.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM $folded_texts),
items AS (
    SELECT item_id::VARCHAR AS item_id,
           regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark),
windows AS (
    SELECT item_id, unnest([words[i:i + 12] FOR i IN generate_series(1, greatest(len(words) - 12, 1))]) AS run
    FROM items WHERE len(words) > 0),
stretches AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - width + 1)) AS start,
           unnest([words[i:i + width - 1] FOR i IN generate_series(1, len(words) - width + 1)]) AS run
    FROM texts, (SELECT DISTINCT len(run) AS width FROM windows)),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + len(run))) AS place FROM stretches JOIN windows USING (run))
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
