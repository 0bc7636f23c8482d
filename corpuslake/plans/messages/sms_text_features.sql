-- Counts and ratios of characters and words for both sheets.
WITH kept AS (
    SELECT message_id, target, coalesce(message, '') AS text
    FROM sms_train
    QUALIFY message_id = min(message_id) OVER (PARTITION BY lower(left(coalesce(message, ''), 100)))
),
messages AS (
    SELECT 'train' AS origin, * FROM kept
    UNION ALL
    SELECT 'score', message_id, 'test', coalesce(message, '') FROM sms_score
)
SELECT origin, message_id, target,
       length(text)::INT AS n_chars,
       len(regexp_extract_all(text, '[^[:space:]]+'))::INT AS n_words,
       len(regexp_extract_all(text, '[A-Z]'))::INT AS n_caps,
       len(regexp_extract_all(text, '[[:punct:]]'))::INT AS n_puncts,
       len(regexp_extract_all(text, '[^[:ascii:]]'))::INT AS n_nonascii,
       len(regexp_extract_all(text, '[a-z]'))::INT AS n_lowers,
       len(regexp_extract_all(text, '[0-9]'))::INT AS n_digits,
       len(regexp_extract_all(text, ','))::INT AS n_commas,
       len(regexp_extract_all(text, '[.]'))::INT AS n_periods,
       len(regexp_extract_all(text, '!'))::INT AS n_exclaims,
       len(list_distinct(regexp_extract_all(text, '[^[:space:]]+')))::INT AS n_unique_words,
       len(regexp_extract_all(text, '[[:space:]]{2,}'))::INT AS n_extra_spaces,
       len(regexp_extract_all(text, '[hH][tT][tT][pP][sS]?://'))::INT AS n_urls,
       len(regexp_extract_all(text, '#[[:alnum:]]'))::INT AS n_hashtags,
       len(regexp_extract_all(text, '@[[:alnum:]]'))::INT AS n_mentions,
       coalesce(n_caps / nullif(n_words, 0), 0) AS rcw,
       n_nonascii / nullif(n_chars, 0) AS rsc,
       n_puncts / nullif(n_chars, 0) AS rpc
FROM messages
