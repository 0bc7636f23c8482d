-- Each model's cutoff with the greatest Youden index.
WITH scores AS (
    SELECT actual, unnest(['svm', 'boost', 'bayes', 'logit']) AS model, unnest([p_svm, p_boost, p_bayes, p_logit]) AS p
    FROM (SELECT DISTINCT * FROM scored_cases)
),
usable AS (
    SELECT model, actual = 'yes' AS is_yes, p FROM scores WHERE actual IN ('yes', 'no') AND p BETWEEN 0 AND 1
),
curve AS (
    SELECT DISTINCT model, p AS cutoff,
           count(*) FILTER (is_yes) OVER above AS tp, count(*) FILTER (NOT is_yes) OVER above AS fp,
           count(*) FILTER (is_yes) OVER whole AS n_yes, count(*) FILTER (NOT is_yes) OVER whole AS n_no
    FROM usable
    WINDOW whole AS (PARTITION BY model), above AS (PARTITION BY model ORDER BY p DESC)
)
SELECT model, cutoff, tp / n_yes - fp / n_no AS youden, tp, fp, n_yes - tp AS fn, n_no - fp AS tn
FROM curve
WHERE n_yes > 0 AND n_no > 0
QUALIFY row_number() OVER (PARTITION BY model ORDER BY tp * n_no - fp * n_yes DESC, cutoff DESC) = 1
