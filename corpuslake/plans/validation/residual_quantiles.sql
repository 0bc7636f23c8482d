-- The deciles of each model's absolute residuals.
WITH scores AS (
    SELECT actual, unnest(['svm', 'boost', 'bayes', 'logit']) AS model, unnest([p_svm, p_boost, p_bayes, p_logit]) AS p
    FROM (SELECT DISTINCT * FROM scored_cases)
),
usable AS (
    SELECT model, actual = 'yes' AS is_yes, p FROM scores WHERE actual IN ('yes', 'no') AND p BETWEEN 0 AND 1
),
deciles AS (
    SELECT model, quantile_cont(abs(is_yes::INT - p), [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1]) AS points
    FROM usable
    GROUP BY model
)
SELECT model, unnest(range(0, 101, 10))::INT AS pct, unnest(points) AS residual FROM deciles
