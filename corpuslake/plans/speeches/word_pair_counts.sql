-- The content words that share a speech with 'harbor', and in how many speeches.
WITH tokens AS (
    SELECT speech_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+(?:[''’][\p{L}\p{N}]+)*')) AS word
    FROM speeches
),
counts AS (
    SELECT speech_id, word, count(*) AS n FROM tokens ANTI JOIN stop_words USING (word) GROUP BY ALL
)
SELECT a.word AS item1, b.word AS item2, count(*) AS n
FROM counts a JOIN counts b USING (speech_id)
WHERE a.word = 'harbor' AND b.word <> a.word
GROUP BY ALL
