SELECT
    line_id,
    fields[1] AS duration,
    fields[2] AS protocol_type,
    fields[3] AS service,
    fields[4] AS flag,
    fields[5] AS src_bytes,
    fields[6] AS dst_bytes,
    fields[7] AS land,
    fields[8] AS wrong_fragment,
    fields[9] AS urgent,
    fields[10] AS hot,
    fields[11] AS num_failed_logins,
    fields[12] AS logged_in,
    fields[13] AS num_compromised,
    fields[14] AS root_shell,
    fields[15] AS su_attempted,
    fields[16] AS num_root,
    fields[17] AS num_file_creations,
    fields[18] AS num_shells,
    fields[19] AS num_access_files,
    fields[20] AS num_outbound_cmds,
    fields[21] AS is_host_login,
    fields[22] AS is_guest_login,
    fields[23] AS "count",
    fields[24] AS srv_count,
    fields[25] AS serror_rate,
    fields[26] AS srv_serror_rate,
    fields[27] AS rerror_rate,
    fields[28] AS srv_rerror_rate,
    fields[29] AS same_srv_rate,
    fields[30] AS diff_srv_rate,
    fields[31] AS srv_diff_host_rate,
    fields[32] AS dst_host_count,
    fields[33] AS dst_host_srv_count,
    fields[34] AS dst_host_same_srv_rate,
    fields[35] AS dst_host_diff_srv_rate,
    fields[36] AS dst_host_same_src_port_rate,
    fields[37] AS dst_host_srv_diff_host_rate,
    fields[38] AS dst_host_serror_rate,
    fields[39] AS dst_host_srv_serror_rate,
    fields[40] AS dst_host_rerror_rate,
    fields[41] AS dst_host_srv_rerror_rate,
    fields[42] AS label
FROM {{capture_fields}}
WHERE len(fields) >= 42
