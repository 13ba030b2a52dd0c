-- Per window and customer, credits and debits with their amounts.
WITH t AS (
  SELECT DISTINCT seq, key, message_time,
         value.transaction_id AS transaction_id, value.account_id AS account_id,
         value.customer_id AS customer_id, epoch_ms(value.event_time) AS event_time,
         value.type AS type, value.operation AS operation, value.amount AS amount,
         value.balance AS balance, value.k_symbol AS k_symbol,
         epoch_ms(value.event_time - (value.event_time % 604800000 + 604800000) % 604800000) AS window_start
  FROM txn_topic
)
SELECT window_start, window_start + INTERVAL 7 DAY AS window_end, customer_id,
       count(*) FILTER (type = 'Credit') AS credits, count(*) FILTER (type = 'Debit') AS debits,
       coalesce(sum(amount::DECIMAL(38, 8)) FILTER (type = 'Credit'), 0)::DOUBLE AS credit_amount,
       coalesce(sum(amount::DECIMAL(38, 8)) FILTER (type = 'Debit'), 0)::DOUBLE AS debit_amount
FROM t WHERE type IN ('Credit', 'Debit') AND event_time IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL
