-- Per window and rewritten account key, transactions.
WITH t AS (
  SELECT DISTINCT seq, key, message_time,
         value.transaction_id AS transaction_id, value.account_id AS account_id,
         value.customer_id AS customer_id, epoch_ms(value.event_time) AS event_time,
         value.type AS type, value.operation AS operation, value.amount AS amount,
         value.balance AS balance, value.k_symbol AS k_symbol,
         epoch_ms(value.event_time - (value.event_time % 604800000 + 604800000) % 604800000) AS window_start
  FROM txn_topic
)
SELECT window_start, window_start + INTERVAL 7 DAY AS window_end, replace(account_id, 'A', 'C') AS account_key,
       count(*) AS transactions
FROM t WHERE event_time IS NOT NULL AND account_id IS NOT NULL GROUP BY ALL
