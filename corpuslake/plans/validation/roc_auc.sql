-- Each model's area under the ROC curve, from the rank sum of its yes cases.
WITH scores AS (
    SELECT actual, unnest(['svm', 'boost', 'bayes', 'logit']) AS model, unnest([p_svm, p_boost, p_bayes, p_logit]) AS p
    FROM (SELECT DISTINCT * FROM scored_cases)
),
usable AS (
    SELECT model, actual = 'yes' AS is_yes, p FROM scores WHERE actual IN ('yes', 'no') AND p BETWEEN 0 AND 1
),
models AS (
    SELECT unnest(['svm', 'boost', 'bayes', 'logit']) AS model
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY model ORDER BY p) + (count(*) OVER (PARTITION BY model, p) - 1) / 2 AS place
    FROM usable
)
SELECT model, count(*) FILTER (is_yes) AS n_yes, count(*) FILTER (NOT is_yes) AS n_no,
       (SELECT count(DISTINCT case_id) FROM scored_cases) - count(p) AS n_skipped,
       (sum(place) FILTER (is_yes) - n_yes * (n_yes + 1) / 2) / nullif(n_yes * n_no, 0) AS auc
FROM models LEFT JOIN ranked USING (model)
GROUP BY model
