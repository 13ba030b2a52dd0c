-- Each transaction with its route by exact type.
WITH t AS (
  SELECT DISTINCT seq, key, message_time,
         value.transaction_id AS transaction_id, value.account_id AS account_id,
         value.customer_id AS customer_id, epoch_ms(value.event_time) AS event_time,
         value.type AS type, value.operation AS operation, value.amount AS amount,
         value.balance AS balance, value.k_symbol AS k_symbol,
         epoch_ms(value.event_time - (value.event_time % 604800000 + 604800000) % 604800000) AS window_start
  FROM txn_topic
)
SELECT seq, CASE WHEN type = 'Credit' THEN 'credits' WHEN type = 'Debit' THEN 'debits' ELSE 'rejected' END AS route,
       transaction_id, account_id, customer_id, event_time, type, operation, amount, balance, k_symbol
FROM t
