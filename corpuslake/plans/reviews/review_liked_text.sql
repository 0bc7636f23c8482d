-- Each review's label, full text and class size.
WITH texts AS (
    SELECT DISTINCT review_id, (rating = 5)::INT AS liked,
           concat_ws(' ', nullif(nullif(title, ''), 'NA'), nullif(nullif(review_text, ''), 'NA')) AS full_text
    FROM reviews
)
SELECT *, count(*) OVER (PARTITION BY liked) AS class_size FROM texts
