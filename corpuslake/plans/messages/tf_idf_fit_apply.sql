-- The unlabeled messages' words under weights fitted on the labeled sheet.
WITH seen AS (
    SELECT message_id, unnest(regexp_extract_all(lower(message), '[\p{L}\p{N}]+(?:[''’][\p{L}\p{N}]+)*')) AS word
    FROM sms_train
),
vocabulary AS (
    SELECT word, count(DISTINCT message_id) AS df, (SELECT count(*) FROM sms_train) AS total
    FROM seen
    GROUP BY word
),
tokens AS (
    SELECT message_id, unnest(regexp_extract_all(lower(message), '[\p{L}\p{N}]+(?:[''’][\p{L}\p{N}]+)*')) AS word
    FROM sms_score
),
shares AS (
    SELECT message_id, word, df, total, count(*) / sum(count(*)) OVER (PARTITION BY message_id) AS tf
    FROM tokens JOIN vocabulary USING (word)
    WHERE 100 * df BETWEEN total AND 99 * total
    GROUP BY message_id, word, df, total
)
SELECT message_id, word, tf, tf * ln(total / df) AS plain, tf * ln((total + 1) / (df + 1)) AS smooth
FROM shares
