-- Frequent pairs of informative words with their log-likelihood ratio.
WITH texts AS (
    SELECT DISTINCT review_id,
           regexp_extract_all(lower(nullif(review_text, 'NA')), '[\p{L}\p{N}]+(?:[''’][\p{L}\p{N}]+)*') AS words
    FROM reviews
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
pairs AS (
    SELECT word1, word2, count(*) AS n
    FROM (SELECT unnest(words[:-2]) AS word1, unnest(words[2:]) AS word2 FROM texts)
    WHERE word1 IN (FROM informative) AND word2 IN (FROM informative)
    GROUP BY ALL
    HAVING count(*) >= 10
),
margins AS (
    SELECT *, sum(n) OVER (PARTITION BY word1)::BIGINT AS n1, sum(n) OVER (PARTITION BY word2)::BIGINT AS n2,
           sum(n) OVER ()::DOUBLE AS total
    FROM pairs
),
tested AS (
    SELECT word1, word2, n, n1, n2, 2 * list_sum([
               cell[1] * ln(cell[1] * total / (cell[2] * cell[3]))
               FOR cell IN [[n, n1, n2], [n1 - n, n1, total - n2], [n2 - n, total - n1, n2],
                            [total - n1 - n2 + n, total - n1, total - n2]]
               IF cell[1] > 0
           ]) AS g2
    FROM margins
)
SELECT *, g2 > 3.841458820694124 AS significant FROM tested
