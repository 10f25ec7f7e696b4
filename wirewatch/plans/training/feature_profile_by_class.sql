SELECT
    dataset, label, feature,
    count(amount) AS present,
    count(*) - count(amount) AS missing,
    min(amount) AS minimum,
    max(amount) AS maximum,
    avg(amount) AS mean,
    stddev_samp(amount) AS stddev,
    median(amount) AS median
FROM {{numeric_values}}
GROUP BY dataset, label, feature
