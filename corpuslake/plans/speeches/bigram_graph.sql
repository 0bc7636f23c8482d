-- Content words that follow each other more than 20 times, with the degrees of both ends.
WITH texts AS (
    SELECT speech_id, regexp_extract_all(lower(text), '[\p{L}\p{N}]+(?:[''’][\p{L}\p{N}]+)*') AS words
    FROM speeches
),
pairs AS (
    SELECT speech_id, unnest(words[:-2]) AS word1, unnest(words[2:]) AS word2 FROM texts
),
edges AS (
    SELECT word1 AS src, word2 AS dst, count(*) AS weight
    FROM pairs
    WHERE word1 NOT IN (SELECT word FROM stop_words) AND word2 NOT IN (SELECT word FROM stop_words)
    GROUP BY ALL
    HAVING count(*) > 20
)
SELECT *, count(*) OVER (PARTITION BY src) AS src_out_degree, count(*) OVER (PARTITION BY dst) AS dst_in_degree
FROM edges
