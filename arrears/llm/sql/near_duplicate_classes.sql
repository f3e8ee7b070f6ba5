WITH RECURSIVE doc AS (
    SELECT doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingle AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (in_order ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM (SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM doc)
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 1 OR place + 4 <= n_words
), member AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingle
), link AS (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM member a JOIN member b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reach AS (
    SELECT doc_id, doc_id AS other FROM doc
    UNION
    SELECT doc_id, b FROM reach JOIN link ON other = a
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id
FROM reach LEFT JOIN (SELECT DISTINCT doc_id, size FROM member) USING (doc_id)
GROUP BY doc_id
