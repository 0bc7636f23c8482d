-- A speech's part of each content word's uses, and the word's share of the corpus.
WITH tokens AS (
    SELECT speech_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+(?:[''’][\p{L}\p{N}]+)*')) AS word
    FROM speeches
),
counts AS (
    SELECT speech_id, word, count(*) AS n FROM tokens ANTI JOIN stop_words USING (word) GROUP BY ALL
)
SELECT *,
       n / sum(n) OVER (PARTITION BY word) AS word_share_by_doc,
       sum(n) OVER (PARTITION BY word) / sum(n) OVER () AS corpus_share
FROM counts
