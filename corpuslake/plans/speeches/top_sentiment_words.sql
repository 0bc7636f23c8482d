-- The ten most frequent positive or negative words, ties kept.
WITH tokens AS (
    SELECT speech_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+(?:[''’][\p{L}\p{N}]+)*')) AS word
    FROM speeches
)
SELECT word, sentiment, count(*) AS n
FROM tokens JOIN sentiment_lexicon USING (word)
WHERE lexicon = 'polarity' AND sentiment IS NOT NULL
GROUP BY word, sentiment
QUALIFY rank() OVER (ORDER BY count(*) DESC) <= 10
