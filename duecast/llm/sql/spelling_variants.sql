-- Long and frequent words, each with the dominant word that is one edit away, and where following those ends.
-- uses: word_occurrences
WITH RECURSIVE words AS (
    SELECT word, count(*) AS n FROM word_occurrences WHERE length(word) >= 6 GROUP BY word HAVING count(*) >= 5
), shortened AS (
    SELECT word, place, left(word, place - 1) || substr(word, place + 1) AS rest
    FROM (SELECT word, unnest(range(1, length(word) + 1)) AS place FROM words)
), near AS (
    SELECT a.word, b.word AS other FROM shortened a JOIN shortened b USING (place, rest) WHERE a.word <> b.word
    UNION SELECT a.word, b.word FROM shortened a JOIN words b ON a.rest = b.word
    UNION SELECT b.word, a.word FROM shortened a JOIN words b ON a.rest = b.word
), neighbours AS (
    SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS best, max(n) AS best_n
    FROM near JOIN words ON other = words.word
    GROUP BY near.word
), formed AS (
    SELECT word, n, coalesce(n_near, 0) AS n_near,
           CASE WHEN best_n >= 5 * n THEN best END AS form,
           CASE WHEN best_n >= 5 * n THEN best_n END AS form_n
    FROM words LEFT JOIN neighbours USING (word)
), chains AS (
    SELECT word, word AS root, form AS following FROM formed
    UNION ALL SELECT chains.word, formed.word, formed.form FROM chains JOIN formed ON chains.following = formed.word
)
SELECT word, form, root, n, n_near, form_n FROM formed JOIN chains USING (word) WHERE following IS NULL
