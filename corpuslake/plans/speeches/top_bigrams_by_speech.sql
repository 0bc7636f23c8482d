-- Each speech's ten most frequent content bigrams, ties kept.
WITH texts AS (
    SELECT speech_id, regexp_extract_all(lower(text), '[\p{L}\p{N}]+(?:[''’][\p{L}\p{N}]+)*') AS words
    FROM speeches
),
pairs AS (
    SELECT speech_id, unnest(words[:-2]) AS word1, unnest(words[2:]) AS word2 FROM texts
),
counts AS (
    SELECT speech_id, word1 || ' ' || word2 AS bigram, count(*) AS n
    FROM pairs
    WHERE word1 NOT IN (SELECT word FROM stop_words) AND word2 NOT IN (SELECT word FROM stop_words)
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY speech_id ORDER BY n DESC)::INT AS place
FROM counts
QUALIFY place <= 10
