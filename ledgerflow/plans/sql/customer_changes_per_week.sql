-- Per 7-day window of message time: versions, new customers, changed and identical versions, customers touched.
WITH c AS (
  SELECT DISTINCT seq, message_time, value.customer_id AS customer_id, value.sex AS sex, value.social AS social,
         value.full_name AS full_name, value.phone AS phone, value.email AS email, value.address1 AS address1,
         value.address2 AS address2, value.city AS city, value.state AS state, value.zipcode AS zipcode,
         value.district_id AS district_id, value.birth_date AS birth_date
  FROM customer_topic WHERE value.customer_id IS NOT NULL
),
h AS (
  SELECT customer_id, message_time,
         lag(seq) OVER w IS NULL AS is_first,
         lag(seq) OVER w IS NULL OR ROW(sex, social, full_name, phone, email, address1, address2, city, state, zipcode,
             district_id, birth_date) IS DISTINCT FROM lag(ROW(sex, social, full_name, phone, email, address1, address2,
             city, state, zipcode, district_id, birth_date)) OVER w AS changed
  FROM c WINDOW w AS (PARTITION BY customer_id ORDER BY seq)
)
SELECT time_bucket(INTERVAL 7 DAY, CAST(message_time AT TIME ZONE 'UTC' AS TIMESTAMP), TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL 7 DAY, CAST(message_time AT TIME ZONE 'UTC' AS TIMESTAMP), TIMESTAMP '1970-01-01') + INTERVAL 7 DAY AS window_end,
       count(*) AS versions, count(*) FILTER (WHERE is_first) AS new_customers,
       count(*) FILTER (WHERE changed AND NOT is_first) AS changed_versions,
       count(*) FILTER (WHERE NOT changed) AS identical_versions, count(DISTINCT customer_id) AS customers
FROM h GROUP BY 1, 2
