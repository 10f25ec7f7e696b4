SELECT
    dataset,
    (3 - grouping(protocol_type) - grouping(service) - grouping(flag))::INT AS depth,
    protocol_type, service, flag,
    count(*) AS records,
    sum(label)::BIGINT AS attacks,
    avg(label) AS attack_share,
    count(DISTINCT label_name) FILTER (label = 1) AS attack_names
FROM {{labelled_records}}
GROUP BY dataset, ROLLUP (protocol_type, service, flag)
