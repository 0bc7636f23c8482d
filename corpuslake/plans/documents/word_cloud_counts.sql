-- The hundred most frequent content words and bigrams, ties kept.
WITH texts AS (
    SELECT regexp_extract_all(lower(text), '[\p{L}\p{N}]+(?:[''’][\p{L}\p{N}]+)*') AS words FROM documents
),
tokens AS (
    SELECT unnest(words) AS word FROM texts
),
pairs AS (
    SELECT unnest(words[:-2]) AS word1, unnest(words[2:]) AS word2 FROM texts
),
counts AS (
    SELECT word AS term, 1 AS n_words, count(*) AS n FROM tokens ANTI JOIN stop_words USING (word) GROUP BY word
    UNION ALL
    SELECT word1 || ' ' || word2, 2, count(*)
    FROM pairs
    WHERE word1 NOT IN (SELECT word FROM stop_words) AND word2 NOT IN (SELECT word FROM stop_words)
    GROUP BY word1, word2
)
SELECT *, n / max(n) OVER (PARTITION BY n_words) AS weight
FROM counts
QUALIFY rank() OVER (PARTITION BY n_words ORDER BY n DESC) <= 100
