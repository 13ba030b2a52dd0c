-- Each version with the next version's seq and whether it changed anything.
WITH c AS (
  SELECT DISTINCT seq, message_time, value.customer_id AS customer_id, value.sex AS sex, value.social AS social,
         value.full_name AS full_name, value.phone AS phone, value.email AS email, value.address1 AS address1,
         value.address2 AS address2, value.city AS city, value.state AS state, value.zipcode AS zipcode,
         value.district_id AS district_id, value.birth_date AS birth_date
  FROM customer_topic WHERE value.customer_id IS NOT NULL
)
SELECT customer_id, seq, lead(seq) OVER w AS valid_to_seq, lead(seq) OVER w IS NULL AS is_current,
       coalesce(lag(seq) OVER w IS NULL OR ROW(customer_id, sex, social, full_name, phone, email, address1, address2, city, state, zipcode, district_id, birth_date) IS DISTINCT FROM lag(ROW(customer_id, sex, social, full_name, phone, email, address1, address2, city, state, zipcode, district_id, birth_date)) OVER w, true) AS changed,
       sex, social, full_name, phone, email, address1, address2, city, state, zipcode, district_id, birth_date
FROM c WINDOW w AS (PARTITION BY customer_id ORDER BY seq)
