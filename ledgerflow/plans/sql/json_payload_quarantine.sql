-- Messages whose payload is not one valid JSON object.
WITH m AS (SELECT DISTINCT seq, key, message_time, payload FROM txn_json_topic)
SELECT seq, key, message_time, payload FROM m WHERE NOT coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) END = 'OBJECT', false)
