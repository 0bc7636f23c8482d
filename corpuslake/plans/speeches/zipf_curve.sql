-- Each speech's words by rank, below rank 500.
WITH tokens AS (
    SELECT speech_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+(?:[''’][\p{L}\p{N}]+)*')) AS word
    FROM speeches
),
counts AS (
    SELECT speech_id, word, count(*) AS n FROM tokens GROUP BY ALL
)
SELECT speech_id, row_number() OVER (PARTITION BY speech_id ORDER BY n DESC, word)::INT AS word_rank,
       word, n, n / sum(n) OVER (PARTITION BY speech_id) AS term_freq
FROM counts
QUALIFY word_rank < 500
