-- Words, distinct words and distinct sentences per speech.
WITH texts AS (
    SELECT speech_id,
           regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}]+(?:[''’][\p{L}\p{N}]+)*') AS words,
           regexp_extract_all(lower(coalesce(text, '')), '[^.!?]+[.!?]*') AS pieces
    FROM speeches
),
trimmed AS (
    SELECT *, [trim(piece, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) FOR piece IN pieces] AS sentences
    FROM texts
)
SELECT speech_id,
       len(words)::INT AS n_words,
       len(list_distinct(words))::INT AS n_distinct,
       len(list_distinct([sentence FOR sentence IN sentences IF sentence <> '']))::INT AS n_sentences
FROM trimmed
