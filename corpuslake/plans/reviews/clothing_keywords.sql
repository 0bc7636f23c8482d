-- Each article's ten informative words of highest tf-idf, ties kept.
WITH texts AS (
    SELECT DISTINCT review_id, clothing_id,
           regexp_extract_all(lower(nullif(review_text, 'NA')), '[\p{L}\p{N}]+(?:[''’][\p{L}\p{N}]+)*') AS words
    FROM reviews
    WHERE clothing_id IS NOT NULL
),
tokens AS (
    SELECT * EXCLUDE (words), unnest(words) AS word FROM texts
),
informative AS (
    SELECT word
    FROM (SELECT DISTINCT word FROM tokens) ANTI JOIN stop_words USING (word)
    WHERE regexp_full_match(word, '\p{L}{2,}')
      AND len([i FOR i IN range(3, length(word) + 1) IF word[i] = word[i - 1] AND word[i] = word[i - 2]]) = 0
),
counts AS (
    SELECT clothing_id, word, count(*) AS n FROM tokens SEMI JOIN informative USING (word) GROUP BY ALL
),
weights AS (
    SELECT *,
           n / sum(n) OVER (PARTITION BY clothing_id) AS tf,
           ln((SELECT count(DISTINCT clothing_id) FROM counts) / count(*) OVER (PARTITION BY word)) AS idf
    FROM counts
)
SELECT clothing_id, word, n, tf * idf AS tf_idf
FROM weights
QUALIFY rank() OVER (PARTITION BY clothing_id ORDER BY round(tf * idf, 12) DESC) <= 10
