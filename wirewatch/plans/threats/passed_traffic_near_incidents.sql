SELECT * EXCLUDE (row_id)
FROM (
    SELECT
        passed.row_id, passed.sensor_id, passed."timestamp", passed.duration, passed.protocol_type,
        passed.src_bytes, passed.dst_bytes, passed.label,
        count(*) AS blocks_nearby,
        min(abs(epoch_us(passed."timestamp") - epoch_us(block."timestamp"))) // 1000 AS nearest_ms
    FROM (SELECT *, row_number() OVER () AS row_id FROM {{predictions}}) AS passed
    JOIN {{predictions}} AS block
        ON block.sensor_id = passed.sensor_id
        AND block."timestamp" >= passed."timestamp" - INTERVAL 60 SECOND
        AND block."timestamp" <= passed."timestamp" + INTERVAL 60 SECOND
    WHERE passed.prediction = 0 AND block.prediction = 1
    GROUP BY ALL
)
