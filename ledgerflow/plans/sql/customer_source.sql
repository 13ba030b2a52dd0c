-- Every distinct customer message as typed rows, null ids included.
SELECT DISTINCT seq, key, message_time, value.customer_id AS customer_id, value.sex AS sex, value.social AS social,
       value.full_name AS full_name, value.phone AS phone, value.email AS email, value.address1 AS address1,
       value.address2 AS address2, value.city AS city, value.state AS state, value.zipcode AS zipcode,
       value.district_id AS district_id, value.birth_date AS birth_date
FROM customer_topic
