-- The topic on the UTC clock. `body` is null unless the bytes are one JSON object.
SELECT
    * REPLACE (sent_at AT TIME ZONE 'UTC' AS sent_at),
    if(json_type(try(decode(value)::JSON)) = 'OBJECT', try(decode(value)::JSON), NULL) AS body
FROM traffic_messages
