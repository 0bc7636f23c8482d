-- Pairs of frequent words whose presence in speeches has phi above 0.65.
WITH tokens AS (
    SELECT speech_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+(?:[''’][\p{L}\p{N}]+)*')) AS word
    FROM speeches
),
counts AS (
    SELECT speech_id, word, count(*) AS n FROM tokens GROUP BY ALL
),
present AS (
    SELECT speech_id, word, count(*) OVER (PARTITION BY word)::DOUBLE AS holding
    FROM counts
    QUALIFY sum(n) OVER (PARTITION BY word) > 20
),
together AS (
    SELECT x.word AS item1, y.word AS item2, x.holding AS a, y.holding AS b, count(*) AS n_both
    FROM present x JOIN present y USING (speech_id)
    WHERE x.word <> y.word
    GROUP BY ALL
),
totaled AS (
    SELECT *, (SELECT count(DISTINCT speech_id) FROM present) AS total FROM together
)
SELECT item1, item2, n_both, (n_both * total - a * b) / sqrt(a * b * (total - a) * (total - b)) AS phi
FROM totaled
WHERE a < total AND b < total AND phi > 0.65
