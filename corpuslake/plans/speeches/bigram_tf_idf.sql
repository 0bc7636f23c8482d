-- Each speech's ten content bigrams of highest tf-idf, ties kept.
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
),
weights AS (
    SELECT *,
           n / sum(n) OVER (PARTITION BY speech_id) AS tf,
           ln((SELECT count(DISTINCT speech_id) FROM counts) / count(*) OVER (PARTITION BY bigram)) AS idf
    FROM counts
)
SELECT *, tf * idf AS tf_idf
FROM weights
QUALIFY rank() OVER (PARTITION BY speech_id ORDER BY round(tf * idf, 12) DESC) <= 10
