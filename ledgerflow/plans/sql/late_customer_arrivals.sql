-- Customers whose first version arrived after some of their transactions.
WITH t AS (
  SELECT DISTINCT seq, key, message_time,
         value.transaction_id AS transaction_id, value.account_id AS account_id,
         value.customer_id AS customer_id, epoch_ms(value.event_time) AS event_time,
         value.type AS type, value.operation AS operation, value.amount AS amount,
         value.balance AS balance, value.k_symbol AS k_symbol,
         epoch_ms(value.event_time - (value.event_time % 604800000 + 604800000) % 604800000) AS window_start
  FROM txn_topic
),
c AS (
  SELECT DISTINCT seq, message_time, value.customer_id AS customer_id, value.sex AS sex, value.social AS social,
         value.full_name AS full_name, value.phone AS phone, value.email AS email, value.address1 AS address1,
         value.address2 AS address2, value.city AS city, value.state AS state, value.zipcode AS zipcode,
         value.district_id AS district_id, value.birth_date AS birth_date
  FROM customer_topic WHERE value.customer_id IS NOT NULL
),
f AS (SELECT customer_id, min(seq) AS first_version_seq FROM c GROUP BY customer_id)
SELECT f.customer_id, f.first_version_seq, min(t.seq) AS first_txn_seq,
       count(*) FILTER (WHERE t.seq < f.first_version_seq) AS txns_before
FROM t JOIN f ON t.customer_id = f.customer_id
GROUP BY f.customer_id, f.first_version_seq HAVING count(*) FILTER (WHERE t.seq < f.first_version_seq) > 0
