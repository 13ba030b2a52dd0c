-- Per week of publish time and customer field, the versions that changed it.
WITH c AS (
  SELECT DISTINCT seq, message_time, value FROM customer_history_topic WHERE value.customer_id IS NOT NULL
),
p AS (
  SELECT *, lag(value) OVER w AS before, row_number() OVER w AS n
  FROM c WINDOW w AS (PARTITION BY value.customer_id ORDER BY seq)
),
x AS (
  SELECT message_time, 'sex' AS field FROM p WHERE n > 1 AND value.sex IS DISTINCT FROM before.sex
  UNION ALL
  SELECT message_time, 'social' AS field FROM p WHERE n > 1 AND value.social IS DISTINCT FROM before.social
  UNION ALL
  SELECT message_time, 'full_name' AS field FROM p WHERE n > 1 AND value.full_name IS DISTINCT FROM before.full_name
  UNION ALL
  SELECT message_time, 'phone' AS field FROM p WHERE n > 1 AND value.phone IS DISTINCT FROM before.phone
  UNION ALL
  SELECT message_time, 'email' AS field FROM p WHERE n > 1 AND value.email IS DISTINCT FROM before.email
  UNION ALL
  SELECT message_time, 'address1' AS field FROM p WHERE n > 1 AND value.address1 IS DISTINCT FROM before.address1
  UNION ALL
  SELECT message_time, 'address2' AS field FROM p WHERE n > 1 AND value.address2 IS DISTINCT FROM before.address2
  UNION ALL
  SELECT message_time, 'city' AS field FROM p WHERE n > 1 AND value.city IS DISTINCT FROM before.city
  UNION ALL
  SELECT message_time, 'state' AS field FROM p WHERE n > 1 AND value.state IS DISTINCT FROM before.state
  UNION ALL
  SELECT message_time, 'zipcode' AS field FROM p WHERE n > 1 AND value.zipcode IS DISTINCT FROM before.zipcode
  UNION ALL
  SELECT message_time, 'district_id' AS field FROM p WHERE n > 1 AND value.district_id IS DISTINCT FROM before.district_id
  UNION ALL
  SELECT message_time, 'birth_date' AS field FROM p WHERE n > 1 AND value.birth_date IS DISTINCT FROM before.birth_date
)
SELECT window_start, window_start + INTERVAL 7 DAY AS window_end, field, count(*) AS changes
FROM (SELECT *, time_bucket(INTERVAL 7 DAY, message_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start FROM x)
GROUP BY window_start, field
