WITH doc AS (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), word AS (
    SELECT row_no, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM doc
), passage AS (
    SELECT *, string_agg(word, ' ') OVER (in_order ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS passage
    FROM word
    WINDOW in_order AS (PARTITION BY row_no ORDER BY place)
), judged AS (
    SELECT *, place + 34 <= n_words AND count(*) OVER (PARTITION BY passage) > 1 AS repeats FROM passage
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM doc LEFT JOIN covered USING (row_no)
GROUP BY row_no, doc_id
