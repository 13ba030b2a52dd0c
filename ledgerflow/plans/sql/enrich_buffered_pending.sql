-- Transactions whose customer id is null or carried by no customer message.
WITH t AS (
  SELECT DISTINCT seq, key, message_time,
         value.transaction_id AS transaction_id, value.account_id AS account_id,
         value.customer_id AS customer_id, epoch_ms(value.event_time) AS event_time,
         value.type AS type, value.operation AS operation, value.amount AS amount,
         value.balance AS balance, value.k_symbol AS k_symbol,
         epoch_ms(value.event_time - (value.event_time % 604800000 + 604800000) % 604800000) AS window_start
  FROM txn_topic
)
SELECT seq, transaction_id, customer_id, event_time FROM t
WHERE customer_id IS NULL OR customer_id NOT IN (SELECT value.customer_id FROM customer_topic WHERE value.customer_id IS NOT NULL)
