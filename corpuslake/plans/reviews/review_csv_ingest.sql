-- Raw CSV records as typed reviews with their status.
WITH records AS (
    SELECT record_id,
           regexp_full_match(',' || record_text, '(,("([^"]|"")*"|[^",]*)){6}') AS well_formed,
           regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"|[^",]*)', 1) AS raw
    FROM review_export
    WHERE record_text <> 'V1,Clothing ID,Age,Title,Review Text,Rating'
),
unquoted AS (
    SELECT *, [nullif(nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), ''), 'NA') FOR f IN raw] AS fields
    FROM records
),
typed AS (
    SELECT *, [try_cast(regexp_extract(f, '^ *(-?[0-9]{1,18})(\.[0-9]*)? *$', 1) AS BIGINT) FOR f IN fields] AS numbers
    FROM unquoted
),
judged AS (
    SELECT *, CASE WHEN NOT well_formed THEN 'malformed' WHEN numbers[1] IS NULL THEN 'bad_id' ELSE 'ok' END AS status
    FROM typed
)
SELECT record_id, status,
       if(status = 'ok', numbers[1], NULL) AS review_id,
       if(status = 'ok', numbers[2], NULL) AS clothing_id,
       if(status = 'ok', numbers[3], NULL) AS age,
       if(status = 'ok', fields[4], NULL) AS title,
       if(status = 'ok', fields[5], NULL) AS review_text,
       if(status = 'ok', numbers[6], NULL) AS rating
FROM judged
