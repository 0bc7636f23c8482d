-- Each model's confusion matrix at 0.5 and its measures.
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
cells AS (
    SELECT model,
           count(*) FILTER (is_yes AND p > 0.5) AS tp, count(*) FILTER (NOT is_yes AND p > 0.5) AS fp,
           count(*) FILTER (is_yes AND p <= 0.5) AS fn, count(*) FILTER (NOT is_yes AND p <= 0.5) AS tn,
           nullif(count(p), 0)::DOUBLE AS total
    FROM models LEFT JOIN usable USING (model)
    GROUP BY model
),
agreed AS (
    SELECT *, ((tp + fp) * (tp + fn) + (fn + tn) * (fp + tn)) / (total * total) AS by_chance FROM cells
)
SELECT model, tp, fp, fn, tn,
       (tp + tn) / total AS accuracy,
       tp / nullif(tp + fn, 0) AS sensitivity,
       tn / nullif(tn + fp, 0) AS specificity,
       tp / nullif(tp + fp, 0) AS ppv,
       (accuracy - by_chance) / nullif(1 - by_chance, 0) AS kappa,
       (sensitivity + specificity) / 2 AS label_auc
FROM agreed
