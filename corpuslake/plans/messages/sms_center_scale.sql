-- The basic counts as z-scores by the labeled sheet.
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
counted AS (
    SELECT origin, message_id,
           length(text)::INT AS n_chars,
           len(regexp_extract_all(text, '[^[:space:]]+'))::INT AS n_words,
           len(regexp_extract_all(text, '[A-Z]'))::INT AS n_caps,
           len(regexp_extract_all(text, '[[:punct:]]'))::INT AS n_puncts,
           len(regexp_extract_all(text, '[^[:ascii:]]'))::INT AS n_nonascii
    FROM messages
),
train AS (
    SELECT * FROM counted WHERE origin = 'train'
)
SELECT origin, message_id,
       (n_chars - (SELECT avg(n_chars) FROM train))
           / (SELECT nullif(stddev_samp(n_chars), 0) FROM train) AS z_chars,
       (n_words - (SELECT avg(n_words) FROM train))
           / (SELECT nullif(stddev_samp(n_words), 0) FROM train) AS z_words,
       (n_caps - (SELECT avg(n_caps) FROM train))
           / (SELECT nullif(stddev_samp(n_caps), 0) FROM train) AS z_caps,
       (n_puncts - (SELECT avg(n_puncts) FROM train))
           / (SELECT nullif(stddev_samp(n_puncts), 0) FROM train) AS z_puncts,
       (n_nonascii - (SELECT avg(n_nonascii) FROM train))
           / (SELECT nullif(stddev_samp(n_nonascii), 0) FROM train) AS z_nonascii
FROM counted
