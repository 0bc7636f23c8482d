-- One label per case by a vote of three in four.
WITH votes AS (
    SELECT DISTINCT case_id, actual,
           len([p FOR p IN [p_svm, p_boost, p_bayes, p_logit] IF p > 0.5 AND p <= 1])::INT AS n_yes
    FROM scored_cases
)
SELECT case_id, n_yes, if(n_yes >= 3, 'yes', 'no') AS vote,
       CASE WHEN actual IN ('yes', 'no') THEN vote = actual END AS correct
FROM votes
