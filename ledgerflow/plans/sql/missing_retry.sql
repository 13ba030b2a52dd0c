-- Missed transactions, why each missed, and the customer that can be found afterwards.
WITH t AS (SELECT DISTINCT seq, value.transaction_id AS transaction_id, value.customer_id AS customer_id FROM txn_topic),
c AS (
  SELECT value.customer_id AS id, min(seq) AS first_seq, arg_max(value, seq) AS v
  FROM customer_topic WHERE value.customer_id IS NOT NULL GROUP BY 1
),
m AS (
  SELECT t.*, coalesce(trim(customer_id, ' '), '') = '' AS blank,
         translate(trim(customer_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS tidy
  FROM t LEFT JOIN c ON c.id = t.customer_id WHERE c.id IS NULL OR t.seq < c.first_seq
)
SELECT seq, transaction_id, customer_id,
       CASE WHEN blank THEN 'no_id' WHEN e.id IS NOT NULL THEN 'late_customer'
            WHEN d.id IS NOT NULL THEN 'malformed_id' ELSE 'unknown_customer' END AS reason,
       coalesce(e.id, d.id) AS found_customer_id,
       CASE WHEN e.id IS NULL THEN d.v.full_name ELSE e.v.full_name END AS full_name,
       CASE WHEN e.id IS NULL THEN d.v.email ELSE e.v.email END AS email,
       CASE WHEN e.id IS NULL THEN d.v.district_id ELSE e.v.district_id END AS district_id
FROM m LEFT JOIN c e ON NOT blank AND e.id = m.customer_id LEFT JOIN c d ON NOT blank AND d.id = m.tidy
