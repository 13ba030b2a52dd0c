-- Valid JSON payloads as the transactions table.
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
  FROM p WHERE payload IS NOT NULL)
SELECT account_id, amount, balance, customer_id, k_symbol, operation, transaction_id, type, message_time, key FROM j
