WITH texts AS (
    SELECT
        message_id, sensor_id, sent_at, duration, protocol_type, src_bytes, dst_bytes, label,
        body ->> 'service' AS service,
        body ->> 'flag' AS flag,
        body ->> 'land' AS land,
        body ->> 'wrong_fragment' AS wrong_fragment,
        body ->> 'urgent' AS urgent,
        body ->> 'hot' AS hot,
        body ->> 'num_failed_logins' AS num_failed_logins,
        body ->> 'logged_in' AS logged_in,
        body ->> 'num_compromised' AS num_compromised,
        body ->> 'root_shell' AS root_shell,
        body ->> 'su_attempted' AS su_attempted,
        body ->> 'num_root' AS num_root,
        body ->> 'num_file_creations' AS num_file_creations,
        body ->> 'num_shells' AS num_shells,
        body ->> 'num_access_files' AS num_access_files,
        body ->> 'num_outbound_cmds' AS num_outbound_cmds,
        body ->> 'is_host_login' AS is_host_login,
        body ->> 'is_guest_login' AS is_guest_login,
        body ->> 'count' AS "count",
        body ->> 'srv_count' AS srv_count,
        body ->> 'serror_rate' AS serror_rate,
        body ->> 'srv_serror_rate' AS srv_serror_rate,
        body ->> 'rerror_rate' AS rerror_rate,
        body ->> 'srv_rerror_rate' AS srv_rerror_rate,
        body ->> 'same_srv_rate' AS same_srv_rate,
        body ->> 'diff_srv_rate' AS diff_srv_rate,
        body ->> 'srv_diff_host_rate' AS srv_diff_host_rate,
        body ->> 'dst_host_count' AS dst_host_count,
        body ->> 'dst_host_srv_count' AS dst_host_srv_count,
        body ->> 'dst_host_same_srv_rate' AS dst_host_same_srv_rate,
        body ->> 'dst_host_diff_srv_rate' AS dst_host_diff_srv_rate,
        body ->> 'dst_host_same_src_port_rate' AS dst_host_same_src_port_rate,
        body ->> 'dst_host_srv_diff_host_rate' AS dst_host_srv_diff_host_rate,
        body ->> 'dst_host_serror_rate' AS dst_host_serror_rate,
        body ->> 'dst_host_srv_serror_rate' AS dst_host_srv_serror_rate,
        body ->> 'dst_host_rerror_rate' AS dst_host_rerror_rate,
        body ->> 'dst_host_srv_rerror_rate' AS dst_host_srv_rerror_rate
    FROM {{wide_messages}}
), typed AS (
    SELECT
        message_id, sensor_id, sent_at::DATE AS sent_date,
        protocol_type, service, flag, src_bytes, dst_bytes,
        list_filter(
            [try_cast(regexp_extract(
                COLUMNS('_rate$'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'
            ) AS DOUBLE)],
            lambda rate: isfinite(rate)
        )[1],
        try_cast(regexp_extract(
            COLUMNS(lambda c: NOT regexp_matches(c, '(_id|_at|_type|service|flag|_bytes|_rate)$'))
                ::VARCHAR,
            '^[+-]?\d+$'
        ) AS INT)
    FROM texts
)
SELECT *
FROM typed
WHERE list_count([UNPACK(COLUMNS(* EXCLUDE (message_id, sensor_id, sent_date))::VARCHAR)]) > 0
