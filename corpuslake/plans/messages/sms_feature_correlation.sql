-- Correlations of the basic counts and ratios within the yes class.
WITH kept AS (
    SELECT message_id, target, coalesce(message, '') AS text
    FROM sms_train
    QUALIFY message_id = min(message_id) OVER (PARTITION BY lower(left(coalesce(message, ''), 100)))
),
counted AS (
    SELECT message_id,
           length(text)::INT AS n_chars,
           len(regexp_extract_all(text, '[^[:space:]]+'))::INT AS n_words,
           len(regexp_extract_all(text, '[A-Z]'))::INT AS n_caps,
           len(regexp_extract_all(text, '[[:punct:]]'))::INT AS n_puncts,
           len(regexp_extract_all(text, '[^[:ascii:]]'))::INT AS n_nonascii,
           coalesce(n_caps / nullif(n_words, 0), 0) AS rcw,
           n_nonascii / nullif(n_chars, 0) AS rsc,
           n_puncts / nullif(n_chars, 0) AS rpc
    FROM kept
    WHERE target = 'yes'
),
long AS (
    UNPIVOT (SELECT message_id, COLUMNS(* EXCLUDE (message_id))::DOUBLE FROM counted)
    ON COLUMNS(* EXCLUDE (message_id))
),
measured AS (
    SELECT x.name AS feature1, y.name AS feature2, count(*) AS n,
           CASE WHEN min(x.value) < max(x.value) AND min(y.value) < max(y.value) THEN corr(x.value, y.value) END AS r
    FROM long x JOIN long y USING (message_id)
    GROUP BY ALL
),
listed AS (
    SELECT ['n_chars', 'n_words', 'n_caps', 'n_puncts', 'n_nonascii', 'rcw', 'rsc', 'rpc'] AS names
),
cells AS (
    SELECT feature1, unnest(names) AS feature2 FROM (SELECT unnest(names) AS feature1, names FROM listed)
)
SELECT feature1, feature2, coalesce(n, 0) AS n, r FROM cells LEFT JOIN measured USING (feature1, feature2)
