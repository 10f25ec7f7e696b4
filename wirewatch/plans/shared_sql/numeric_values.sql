-- One row for each record and numeric feature. NaN is turned into null.
SELECT record_id, dataset, label, feature, nullif(amount, 'NaN') AS amount
FROM (
    SELECT record_id, dataset, label, COLUMNS(* EXCLUDE (
        record_id, dataset, label, protocol_type, service, flag, label_name, difficulty
    ))::DOUBLE
    FROM {{labelled_records}}
) UNPIVOT INCLUDE NULLS (amount FOR feature IN (COLUMNS(* EXCLUDE (record_id, dataset, label))))
