-- Each speech's ten words of highest tf-idf, ties kept.
WITH tokens AS (
    SELECT speech_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+(?:[''’][\p{L}\p{N}]+)*')) AS word
    FROM speeches
),
counts AS (
    SELECT speech_id, word, count(*) AS n FROM tokens GROUP BY ALL
),
weights AS (
    SELECT *,
           n / sum(n) OVER (PARTITION BY speech_id) AS tf,
           ln((SELECT count(DISTINCT speech_id) FROM counts) / count(*) OVER (PARTITION BY word)) AS idf
    FROM counts
)
SELECT *, tf * idf AS tf_idf
FROM weights
QUALIFY rank() OVER (PARTITION BY speech_id ORDER BY round(tf * idf, 12) DESC) <= 10
