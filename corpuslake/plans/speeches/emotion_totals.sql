-- The ten emotions with the most matching words, ties kept.
WITH tokens AS (
    SELECT speech_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+(?:[''’][\p{L}\p{N}]+)*')) AS word
    FROM speeches
)
SELECT sentiment, count(*) AS n
FROM tokens JOIN sentiment_lexicon USING (word)
WHERE lexicon = 'emotion' AND sentiment IS NOT NULL
GROUP BY sentiment
QUALIFY rank() OVER (ORDER BY count(*) DESC) <= 10
