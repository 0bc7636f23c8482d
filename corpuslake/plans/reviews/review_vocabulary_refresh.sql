-- Frequent informative words and the month in which each reached ten occurrences.
WITH texts AS (
    SELECT DISTINCT review_id, strftime(make_timestamp(epoch_us(received_at)), '%Y-%m') AS month,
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
monthly AS (
    SELECT word, month, count(*) AS uses, count(DISTINCT review_id) AS holders,
           sum(count(*)) OVER (PARTITION BY word ORDER BY month) AS so_far
    FROM tokens SEMI JOIN informative USING (word)
    GROUP BY word, month
)
SELECT word, sum(uses)::BIGINT AS n, sum(holders)::BIGINT AS n_reviews,
       min(month) FILTER (so_far >= 10) AS entered
FROM monthly
GROUP BY word
HAVING sum(uses) >= 10
