-- Documents without digits, punctuation, capitals and basic stop words.
WITH spaced AS (
    SELECT doc_id, regexp_replace(text, '[\p{Z}\p{Cc}\[\]?:\-.,$\\]', ' ', 'g') AS text FROM documents
),
texts AS (
    SELECT doc_id, string_split(lower(regexp_replace(text, '[[:digit:][:punct:]]', '', 'g')), ' ') AS pieces,
           (SELECT coalesce(list(word), []) FROM stop_words WHERE list_name = 'basic') AS stops
    FROM spaced
),
kept AS (
    SELECT doc_id, [piece FOR piece IN pieces IF piece <> '' AND NOT list_contains(stops, piece)] AS words
    FROM texts
)
SELECT doc_id, if(len(words) = 0, '', array_to_string(words, ' ')) AS clean_text, len(words)::INT AS n_words
FROM kept
