-- Each class's kernel density of message lengths.
WITH lengths AS (
    SELECT target, length(message) AS size FROM sms_train WHERE target IN ('yes', 'no') AND length(message) < 300
),
spreads AS (
    SELECT target, count(*) AS n, stddev_samp(size) AS sd, quantile_cont(size, 0.75) - quantile_cont(size, 0.25) AS iqr
    FROM lengths
    GROUP BY target
    HAVING min(size) < max(size)
),
grid AS (
    SELECT target, unnest(range(300))::INT AS n_chars, 0.9 * if(iqr > 0, least(sd, iqr / 1.34), sd) * pow(n, -0.2) AS h
    FROM spreads
),
curves AS (
    SELECT target, n_chars, avg(exp(-0.5 * pow((n_chars - size) / h, 2)) / (h * sqrt(2 * pi()))) AS height
    FROM grid JOIN lengths USING (target)
    GROUP BY ALL
)
SELECT target, n_chars, if(height < 1e-12, 0, height) AS density FROM curves
