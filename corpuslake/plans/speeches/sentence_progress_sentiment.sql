-- Valence summed by a sentence's progress through its speech.
WITH texts AS (
    SELECT speech_id, regexp_extract_all(lower(text), '[^.!?]+[.!?]*') AS pieces FROM speeches
),
pieces AS (
    SELECT speech_id, generate_subscripts(pieces, 1) AS place, unnest(pieces) AS piece FROM texts
),
firsts AS (
    SELECT speech_id, min(place) AS place,
           trim(piece, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS sentence
    FROM pieces
    GROUP BY ALL
),
progressed AS (
    SELECT speech_id, sentence,
           round_even(100 * row_number() OVER (PARTITION BY speech_id ORDER BY place)
                      / count(*) OVER (PARTITION BY speech_id), 0)::INT AS progress
    FROM firsts
    WHERE sentence <> ''
),
tokens AS (
    SELECT speech_id, progress,
           unnest(regexp_extract_all(lower(sentence), '[\p{L}\p{N}]+(?:[''’][\p{L}\p{N}]+)*')) AS word
    FROM progressed
)
SELECT speech_id, progress, sum(score)::BIGINT AS score_sum
FROM tokens JOIN sentiment_lexicon USING (word)
WHERE lexicon = 'valence' AND score IS NOT NULL
GROUP BY ALL
