-- Log-scale histograms of review word counts and of speech term frequencies.
WITH texts AS (
    SELECT DISTINCT review_id,
           regexp_extract_all(lower(nullif(review_text, 'NA')), '[\p{L}\p{N}]+(?:[''’][\p{L}\p{N}]+)*') AS words
    FROM reviews
),
tokens AS (
    SELECT speech_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+(?:[''’][\p{L}\p{N}]+)*')) AS word
    FROM speeches
),
counts AS (
    SELECT speech_id, word, count(*) AS n FROM tokens GROUP BY ALL
),
series AS (
    SELECT 'review_counts' AS series, count(*)::DOUBLE AS value
    FROM (SELECT unnest(words) AS word FROM texts) ANTI JOIN stop_words USING (word)
    GROUP BY word
    UNION ALL
    SELECT 'speech_shares', n / sum(n) OVER (PARTITION BY speech_id) FROM counts
),
ranged AS (
    SELECT *, min(value) OVER (PARTITION BY series) AS low, max(value) OVER (PARTITION BY series) AS high
    FROM series
)
SELECT series,
       if(low = high, 1, least(30, 1 + floor(30 * ln(value / low) / ln(high / low) + 1e-9)))::INT AS bin,
       count(*) AS n, min(value) AS min_value, max(value) AS max_value
FROM ranged
GROUP BY ALL
