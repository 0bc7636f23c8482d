-- Class shares before and after dropping repeats.
WITH kept AS (
    SELECT message_id, target, coalesce(message, '') AS text
    FROM sms_train
    QUALIFY message_id = min(message_id) OVER (PARTITION BY lower(left(coalesce(message, ''), 100)))
),
staged AS (
    SELECT 'raw' AS stage, target FROM sms_train UNION ALL SELECT 'kept', target FROM kept
)
SELECT stage, target, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY stage) AS share
FROM staged
WHERE target IS NOT NULL
GROUP BY stage, target
