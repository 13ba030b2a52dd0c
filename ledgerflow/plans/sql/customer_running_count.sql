-- Per customer, 1, 2, 3, ... in seq order.
WITH t AS (
  SELECT DISTINCT seq, key, message_time,
         value.transaction_id AS transaction_id, value.account_id AS account_id,
         value.customer_id AS customer_id, epoch_ms(value.event_time) AS event_time,
         value.type AS type, value.operation AS operation, value.amount AS amount,
         value.balance AS balance, value.k_symbol AS k_symbol,
         epoch_ms(value.event_time - (value.event_time % 604800000 + 604800000) % 604800000) AS window_start
  FROM txn_topic
)
SELECT seq, customer_id, running_count,
       'Transactions for customer ''' || customer_id || ''' - ' || CAST(running_count AS VARCHAR) || '.' AS line
FROM (SELECT seq, customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY seq) AS running_count
      FROM t WHERE customer_id IS NOT NULL)
