-- Scored words that directly follow a negator.
WITH texts AS (
    SELECT speech_id, regexp_extract_all(lower(text), '[\p{L}\p{N}]+(?:[''’][\p{L}\p{N}]+)*') AS words
    FROM speeches
),
pairs AS (
    SELECT speech_id, unnest(words[:-2]) AS word1, unnest(words[2:]) AS word2 FROM texts
)
SELECT word1 AS negator, word, score, count(*) AS n, count(*) * score AS contribution
FROM pairs JOIN sentiment_lexicon ON word2 = word
WHERE word1 IN ('not', 'no', 'never', 'without', 'hardly') AND lexicon = 'valence' AND score IS NOT NULL
GROUP BY negator, word, score
