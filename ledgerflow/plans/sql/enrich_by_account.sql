-- Enrichment keyed on the account id with every A replaced by C.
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
a AS (SELECT * REPLACE (replace(account_id, 'A', 'C') AS account_id) FROM t)
SELECT a.seq, a.transaction_id, a.account_id, a.customer_id, a.event_time, a.type, a.operation, a.amount, a.balance,
       a.k_symbol, v.seq AS customer_seq, v.sex, v.social, v.full_name, v.phone, v.email, v.address1, v.address2, v.city, v.state, v.zipcode, v.district_id, v.birth_date,
       CASE WHEN v.seq IS NULL THEN 'missing' ELSE 'matched' END AS status
FROM a ASOF LEFT JOIN c v ON a.account_id = v.customer_id AND a.seq > v.seq
