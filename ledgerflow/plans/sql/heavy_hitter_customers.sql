-- Customers with at least 1% of the transactions that have a customer id (exact counts).
WITH t AS (
  SELECT DISTINCT seq, key, message_time,
         value.transaction_id AS transaction_id, value.account_id AS account_id,
         value.customer_id AS customer_id, epoch_ms(value.event_time) AS event_time,
         value.type AS type, value.operation AS operation, value.amount AS amount,
         value.balance AS balance, value.k_symbol AS k_symbol,
         epoch_ms(value.event_time - (value.event_time % 604800000 + 604800000) % 604800000) AS window_start
  FROM txn_topic
),
g AS (SELECT customer_id, count(*) AS n FROM t WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, n AS est_transactions FROM g WHERE n >= 0.01 * (SELECT sum(n) FROM g)
