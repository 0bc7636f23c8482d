-- Each speech's distinct sentences in order.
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
)
SELECT speech_id, row_number() OVER (PARTITION BY speech_id ORDER BY place)::INT AS sentence_no, sentence
FROM firsts
WHERE sentence <> ''
