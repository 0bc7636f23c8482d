-- Each title's numbered ASCII words, without digits, single letters and stop words.
WITH texts AS (
    SELECT posting_id, [
               lower(piece) FOR piece IN regexp_extract_all(jobtitle, '[A-Za-z0-9_]+')
               IF length(piece) >= 2 AND NOT regexp_matches(piece, '[0-9]') AND lower(piece) NOT IN string_split(
                   'ax you edu subject can lines re what there all we one the an of or in for by on but is not '
                   || 'with as was if they are this and it have from at my be that to com org like likes so', ' ')
           ] AS words
    FROM job_titles
)
SELECT posting_id, generate_subscripts(words, 1)::INT AS word_no, unnest(words) AS word FROM texts
