-- Enrichment in which a miss waits an hour at most for its customer, ten misses a customer.
WITH t AS (SELECT DISTINCT seq, message_time, value AS txn, value.customer_id AS customer_id FROM txn_topic),
c AS (
  SELECT DISTINCT seq, value.customer_id AS customer_id, {'seq': seq, 'message_time': message_time, 'fields': value} AS version
  FROM customer_topic WHERE value.customer_id IS NOT NULL
),
e AS (
  SELECT t.*, v.version AS latest, f.version AS earliest
  FROM t ASOF LEFT JOIN c v ON t.customer_id = v.customer_id AND t.seq > v.seq
  LEFT JOIN (SELECT customer_id, arg_min(version, seq) AS version FROM c GROUP BY customer_id) f ON t.customer_id = f.customer_id
),
w AS (
  SELECT *, latest IS NULL AND earliest.message_time <= message_time + INTERVAL 1 HOUR
            AND row_number() OVER (PARTITION BY customer_id, latest IS NULL ORDER BY seq DESC) <= 10 AS replayed
  FROM e
),
r AS (SELECT *, CASE WHEN replayed THEN earliest ELSE latest END AS x FROM w)
SELECT seq, txn.transaction_id, txn.account_id, customer_id, epoch_ms(txn.event_time) AS event_time, txn.type, txn.operation,
       txn.amount, txn.balance, txn.k_symbol, x.seq AS customer_seq, x.fields.sex AS sex, x.fields.social AS social, x.fields.full_name AS full_name, x.fields.phone AS phone, x.fields.email AS email, x.fields.address1 AS address1, x.fields.address2 AS address2, x.fields.city AS city, x.fields.state AS state, x.fields.zipcode AS zipcode, x.fields.district_id AS district_id, x.fields.birth_date AS birth_date,
       CASE WHEN latest IS NOT NULL THEN 'matched' WHEN replayed THEN 'replayed' ELSE 'missing' END AS status
FROM r
