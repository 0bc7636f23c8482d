-- The basic counts as z-scores of their logarithms, in long form.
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
long AS (
    UNPIVOT counted ON n_chars, n_words, n_caps, n_puncts, n_nonascii INTO NAME feature VALUE raw
)
SELECT *, CASE WHEN min(raw) OVER same < max(raw) OVER same
               THEN (ln(1 + raw) - avg(ln(1 + raw)) OVER same) / stddev_samp(ln(1 + raw)) OVER same
               ELSE 0 END AS normalized
FROM long
WINDOW same AS (PARTITION BY feature)
