-- Positive and negative words per lexicon, speech and block of 30 words.
WITH texts AS (
    SELECT speech_id, regexp_extract_all(lower(text), '[\p{L}\p{N}]+(?:[''’][\p{L}\p{N}]+)*') AS words
    FROM speeches
),
tokens AS (
    SELECT speech_id, generate_subscripts(words, 1) AS word_no, unnest(words) AS word FROM texts
)
SELECT lexicon, speech_id, (word_no // 30 + 1)::INT AS block,
       count(*) FILTER (sentiment = 'positive') AS positive,
       count(*) FILTER (sentiment = 'negative') AS negative,
       positive - negative AS net
FROM tokens JOIN sentiment_lexicon USING (word)
WHERE lexicon IN ('polarity', 'emotion') AND sentiment IN ('positive', 'negative')
GROUP BY lexicon, speech_id, block
