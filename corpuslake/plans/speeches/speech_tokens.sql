-- Every word occurrence with its position and whether it is a stop word.
WITH texts AS (
    SELECT speech_id, regexp_extract_all(lower(text), '[\p{L}\p{N}]+(?:[''’][\p{L}\p{N}]+)*') AS words
    FROM speeches
),
tokens AS (
    SELECT speech_id, generate_subscripts(words, 1) AS word_no, unnest(words) AS word FROM texts
)
SELECT speech_id, word_no::INT AS word_no, word, word IN (SELECT word FROM stop_words) AS is_stop
FROM tokens
