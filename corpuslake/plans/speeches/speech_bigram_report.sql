-- The ten most frequent bigrams with and without stop words, ties kept.
WITH texts AS (
    SELECT speech_id, regexp_extract_all(lower(text), '[\p{L}\p{N}]+(?:[''’][\p{L}\p{N}]+)*') AS words
    FROM speeches
),
pairs AS (
    SELECT speech_id, unnest(words[:-2]) AS word1, unnest(words[2:]) AS word2 FROM texts
),
scoped AS (
    SELECT 'all' AS scope, word1 || ' ' || word2 AS bigram FROM pairs
    UNION ALL
    SELECT 'content', word1 || ' ' || word2
    FROM pairs
    WHERE word1 NOT IN (SELECT word FROM stop_words) AND word2 NOT IN (SELECT word FROM stop_words)
)
SELECT scope, bigram, count(*) AS n
FROM scoped
GROUP BY scope, bigram
QUALIFY rank() OVER (PARTITION BY scope ORDER BY count(*) DESC) <= 10
