-- What is left of each document without the 50-word windows that a document with a smaller id has too.
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS word_no FROM split
), windows AS (
    SELECT doc_id, word_no, string_agg(word, ' ') OVER ahead AS content
    FROM numbered
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY word_no ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50
), repeats AS (
    SELECT doc_id, word_no FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY word_no) AS kept_text
    FROM numbered
    ANTI JOIN (SELECT doc_id, unnest(range(word_no, word_no + 50)) AS word_no FROM repeats) USING (doc_id, word_no)
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
