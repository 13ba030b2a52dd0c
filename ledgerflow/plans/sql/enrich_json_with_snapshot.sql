-- JSON-topic transactions with the current customer's name, email and district.
WITH m AS (SELECT DISTINCT seq, key, message_time, payload FROM txn_json_topic),
p AS (
  SELECT seq, key, message_time,
         CASE WHEN CASE WHEN json_valid(payload) THEN json_type(payload) END = 'OBJECT' THEN payload END AS payload FROM m),
j AS (
  SELECT seq, key, message_time, payload,
         payload ->> '$.accountId' AS account_id, payload ->> '$.customerId' AS customer_id,
         payload ->> '$.ksymbol' AS k_symbol, payload ->> '$.operation' AS operation,
         payload ->> '$.transactionId' AS transaction_id, payload ->> '$.type' AS type,
         CASE WHEN json_type(payload, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(payload ->> '$.amount' AS DOUBLE)
              WHEN json_type(payload, '$.amount') = 'VARCHAR' AND regexp_matches(payload ->> '$.amount', '^ *[+-]?[0-9]+(\.[0-9]+)? *$')
                   THEN CAST(trim(payload ->> '$.amount') AS DOUBLE) END AS amount,
         CASE WHEN json_type(payload, '$.balance') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(payload ->> '$.balance' AS DOUBLE)
              WHEN json_type(payload, '$.balance') = 'VARCHAR' AND regexp_matches(payload ->> '$.balance', '^ *[+-]?[0-9]+(\.[0-9]+)? *$')
                   THEN CAST(trim(payload ->> '$.balance') AS DOUBLE) END AS balance
  FROM p WHERE payload IS NOT NULL),
c AS (
  SELECT DISTINCT seq, message_time, value.customer_id AS customer_id, value.sex AS sex, value.social AS social,
         value.full_name AS full_name, value.phone AS phone, value.email AS email, value.address1 AS address1,
         value.address2 AS address2, value.city AS city, value.state AS state, value.zipcode AS zipcode,
         value.district_id AS district_id, value.birth_date AS birth_date
  FROM customer_topic WHERE value.customer_id IS NOT NULL
),
s AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC) = 1)
SELECT j.seq, j.transaction_id, j.customer_id, j.amount, s.full_name, s.email, s.district_id, s.customer_id IS NOT NULL AS matched
FROM j LEFT JOIN s ON j.customer_id = s.customer_id
