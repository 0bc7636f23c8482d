-- The connected groups of the bigram network, each named after its first word.
WITH RECURSIVE texts AS (
    SELECT speech_id, regexp_extract_all(lower(text), '[\p{L}\p{N}]+(?:[''’][\p{L}\p{N}]+)*') AS words
    FROM speeches
),
pairs AS (
    SELECT speech_id, unnest(words[:-2]) AS word1, unnest(words[2:]) AS word2 FROM texts
),
edges AS (
    SELECT word1 AS src, word2 AS dst, count(*) AS weight
    FROM pairs
    WHERE word1 NOT IN (SELECT word FROM stop_words) AND word2 NOT IN (SELECT word FROM stop_words)
    GROUP BY ALL
    HAVING count(*) > 20
),
links AS (
    SELECT src, dst FROM edges UNION SELECT dst, src FROM edges
),
reached AS (
    SELECT src AS word, src AS other FROM links
    UNION
    SELECT word, dst FROM reached JOIN links ON other = src
),
named AS (
    SELECT word, min(other) AS component FROM reached GROUP BY word
)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM named
