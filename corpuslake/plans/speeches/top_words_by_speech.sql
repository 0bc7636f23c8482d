-- Each speech's ten most frequent content words, ties kept.
WITH tokens AS (
    SELECT speech_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+(?:[''’][\p{L}\p{N}]+)*')) AS word
    FROM speeches
),
counts AS (
    SELECT speech_id, word, count(*) AS n FROM tokens ANTI JOIN stop_words USING (word) GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY speech_id ORDER BY n DESC)::INT AS place
FROM counts
QUALIFY place <= 10
