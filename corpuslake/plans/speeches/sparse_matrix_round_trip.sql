-- Each speech's word counts as a sparse row over the sorted dictionary.
WITH tokens AS (
    SELECT speech_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+(?:[''’][\p{L}\p{N}]+)*')) AS word
    FROM speeches
),
counts AS (
    SELECT speech_id, word, count(*) AS n FROM tokens GROUP BY ALL
),
cells AS (
    SELECT speech_id, n, dense_rank() OVER (ORDER BY word) - 1 AS number FROM counts
),
matrix AS (
    SELECT speech_id, list(number ORDER BY number) AS indices, list(n ORDER BY number) AS amounts
    FROM cells
    GROUP BY speech_id
)
SELECT speech_id, (SELECT count(DISTINCT word) FROM counts) AS width,
       coalesce(indices, []) AS indices, coalesce(amounts, []) AS counts
FROM speeches LEFT JOIN matrix USING (speech_id)
