-- Each message's valence and polarity.
WITH kept AS (
    SELECT message_id, target, coalesce(message, '') AS text
    FROM sms_train
    QUALIFY message_id = min(message_id) OVER (PARTITION BY lower(left(coalesce(message, ''), 100)))
),
messages AS (
    SELECT 'train' AS origin, * FROM kept
    UNION ALL
    SELECT 'score', message_id, 'test', coalesce(message, '') FROM sms_score
),
tokens AS (
    SELECT origin, message_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+(?:[''’][\p{L}\p{N}]+)*')) AS word
    FROM messages
),
sums AS (
    SELECT origin, message_id,
           sum(score) FILTER (lexicon = 'valence') AS valence,
           count(*) FILTER (lexicon = 'polarity' AND sentiment = 'positive')
               - count(*) FILTER (lexicon = 'polarity' AND sentiment = 'negative') AS polarity
    FROM tokens JOIN sentiment_lexicon USING (word)
    GROUP BY ALL
)
SELECT origin, message_id, coalesce(valence, 0)::BIGINT AS valence, coalesce(polarity, 0) AS polarity
FROM messages LEFT JOIN sums USING (origin, message_id)
