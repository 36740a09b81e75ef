-- The connected components of the documents whose 5-word shingles have a Jaccard similarity of 0.85 or more.
WITH RECURSIVE split AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM $folded_texts),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN generate_series(1, greatest(len(words) - 4, 1))])
               AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 85 * (x.n_shingles + y.n_shingles - common)),
reached AS (SELECT doc_id, doc_id AS other FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
