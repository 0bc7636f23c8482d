-- Per article, the correlation of rating and negation-aware sentiment.
WITH texts AS (
    SELECT DISTINCT review_id, clothing_id, rating,
           regexp_extract_all(lower(nullif(review_text, 'NA')), '[\p{L}\p{N}]+(?:[''’][\p{L}\p{N}]+)*') AS words
    FROM reviews
    WHERE clothing_id IS NOT NULL AND rating BETWEEN 1 AND 5
),
tokens AS (
    SELECT review_id, unnest(words) AS word, unnest(list_prepend('', words)) AS previous FROM texts
),
scores AS (
    SELECT review_id, sum(if(previous IN ('not', 'no', 'never', 'without', 'hardly'), -score, score)) AS total
    FROM tokens JOIN sentiment_lexicon USING (word)
    WHERE lexicon = 'valence'
    GROUP BY review_id
),
articles AS (
    SELECT clothing_id, count(*) AS n_reviews, avg(rating) AS mean_rating, avg(mood) AS mean_sentiment,
           CASE WHEN min(rating) < max(rating) AND min(mood) < max(mood) THEN corr(rating, mood) END AS r
    FROM (SELECT clothing_id, rating, coalesce(total, 0) AS mood FROM texts LEFT JOIN scores USING (review_id))
    GROUP BY clothing_id
)
SELECT * REPLACE (if(abs(r) <= 1e-9, 0, r) AS r) FROM articles
