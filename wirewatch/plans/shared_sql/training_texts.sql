-- The fields of the training lines by name, as text. An empty field is null.
SELECT
    line_id,
    nullif(fields[1], '') AS duration,
    nullif(fields[2], '') AS protocol_type,
    nullif(fields[3], '') AS service,
    nullif(fields[4], '') AS flag,
    nullif(fields[5], '') AS src_bytes,
    nullif(fields[6], '') AS dst_bytes,
    nullif(fields[7], '') AS land,
    nullif(fields[8], '') AS wrong_fragment,
    nullif(fields[9], '') AS urgent,
    nullif(fields[10], '') AS hot,
    nullif(fields[11], '') AS num_failed_logins,
    nullif(fields[12], '') AS logged_in,
    nullif(fields[13], '') AS num_compromised,
    nullif(fields[14], '') AS root_shell,
    nullif(fields[15], '') AS su_attempted,
    nullif(fields[16], '') AS num_root,
    nullif(fields[17], '') AS num_file_creations,
    nullif(fields[18], '') AS num_shells,
    nullif(fields[19], '') AS num_access_files,
    nullif(fields[20], '') AS num_outbound_cmds,
    nullif(fields[21], '') AS is_host_login,
    nullif(fields[22], '') AS is_guest_login,
    nullif(fields[23], '') AS "count",
    nullif(fields[24], '') AS srv_count,
    nullif(fields[25], '') AS serror_rate,
    nullif(fields[26], '') AS srv_serror_rate,
    nullif(fields[27], '') AS rerror_rate,
    nullif(fields[28], '') AS srv_rerror_rate,
    nullif(fields[29], '') AS same_srv_rate,
    nullif(fields[30], '') AS diff_srv_rate,
    nullif(fields[31], '') AS srv_diff_host_rate,
    nullif(fields[32], '') AS dst_host_count,
    nullif(fields[33], '') AS dst_host_srv_count,
    nullif(fields[34], '') AS dst_host_same_srv_rate,
    nullif(fields[35], '') AS dst_host_diff_srv_rate,
    nullif(fields[36], '') AS dst_host_same_src_port_rate,
    nullif(fields[37], '') AS dst_host_srv_diff_host_rate,
    nullif(fields[38], '') AS dst_host_serror_rate,
    nullif(fields[39], '') AS dst_host_srv_serror_rate,
    nullif(fields[40], '') AS dst_host_rerror_rate,
    nullif(fields[41], '') AS dst_host_srv_rerror_rate,
    nullif(fields[42], '') AS label_name,
    nullif(fields[43], '') AS difficulty
FROM {{training_fields}}
