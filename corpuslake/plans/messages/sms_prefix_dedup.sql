-- The first message of each opening.
SELECT message_id, target, message, count(*) OVER alike - 1 AS n_dropped
FROM sms_train
WINDOW alike AS (PARTITION BY lower(left(coalesce(message, ''), 100)))
QUALIFY message_id = min(message_id) OVER alike
