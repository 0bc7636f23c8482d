-- Per speech, the correlation of the two word shares. The p-value uses the finite series for Student's t.
WITH tokens AS (
    SELECT speech_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+(?:[''’][\p{L}\p{N}]+)*')) AS word
    FROM speeches
),
counts AS (
    SELECT speech_id, word, count(*) AS n FROM tokens ANTI JOIN stop_words USING (word) GROUP BY ALL
),
shares AS (
    SELECT *,
           n / sum(n) OVER (PARTITION BY word) AS word_share_by_doc,
           sum(n) OVER (PARTITION BY word) / sum(n) OVER () AS corpus_share
    FROM counts
),
tested AS (
    SELECT speech_id, count(*) AS n_distinct, count(*) % 2 AS odd,
           CASE WHEN count(*) >= 3 AND min(corpus_share) < max(corpus_share)
                     AND min(word_share_by_doc) < max(word_share_by_doc)
                THEN round(corr(corpus_share, word_share_by_doc), 14) END AS r
    FROM shares
    GROUP BY speech_id
),
tails AS (
    SELECT *, 1 - odd * asin(abs(r)) * 2 / pi() - abs(r) / sqrt(pi()) * coalesce(list_sum([
               exp(lgamma((k + 1) / 2) - lgamma(k / 2 + 1)) * pow(1 - r * r, k / 2)
               FOR k IN range(odd, n_distinct - 2, 2)
           ]), 0) AS p
    FROM tested
)
SELECT speech_id, n_distinct, r, if(p < 1e-12, 0, p) AS p_value FROM tails
