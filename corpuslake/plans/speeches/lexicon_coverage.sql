-- Each lexicon's size and its share of the speeches' word occurrences.
WITH tokens AS (
    SELECT speech_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+(?:[''’][\p{L}\p{N}]+)*')) AS word
    FROM speeches
),
totals AS (
    SELECT word, count(*) AS n FROM tokens GROUP BY word
),
entries AS (
    SELECT lexicon, word, count(*) AS copies FROM sentiment_lexicon GROUP BY ALL
)
SELECT lexicon, sum(copies)::BIGINT AS n_entries, count(*) AS n_words, count(n) AS n_words_found,
       coalesce(sum(n), 0)::BIGINT AS n_hits, n_hits / (SELECT sum(n) FROM totals) AS coverage
FROM entries LEFT JOIN totals USING (word)
GROUP BY lexicon
