-- The ten most frequent content words, ties kept.
WITH tokens AS (
    SELECT speech_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+(?:[''’][\p{L}\p{N}]+)*')) AS word
    FROM speeches
)
SELECT word, count(*) AS n
FROM tokens ANTI JOIN stop_words USING (word)
GROUP BY word
QUALIFY rank() OVER (ORDER BY count(*) DESC) <= 10
