SELECT message_id, sensor_id, sha256(value) AS digest FROM traffic_messages
