-- Each review's counts over the pruned vocabulary, scaled to sum to one.
WITH texts AS (
    SELECT review_key, [
               word FOR word IN regexp_extract_all(lower(review), '[\p{L}\p{N}]+(?:[''’][\p{L}\p{N}]+)*')
               IF word NOT IN ('i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your', 'yours')
           ] AS words
    FROM movie_reviews
),
terms AS (
    SELECT review_key, unnest(words || [words[i] || '_' || words[i + 1] FOR i IN range(1, len(words))]) AS term
    FROM texts
),
vocabulary AS (
    SELECT term, count(*) AS term_count, count(DISTINCT review_key) AS doc_count
    FROM terms
    GROUP BY term
    HAVING term_count >= 10 AND (SELECT count(*) FROM movie_reviews) BETWEEN 2 * doc_count AND 1000 * doc_count
)
SELECT review_key, term, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY review_key) AS weight
FROM terms SEMI JOIN vocabulary USING (term)
GROUP BY review_key, term
