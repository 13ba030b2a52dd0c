-- Ten most active customers per window, ties by id in code point order.
WITH t AS (
  SELECT DISTINCT seq, key, message_time,
         value.transaction_id AS transaction_id, value.account_id AS account_id,
         value.customer_id AS customer_id, epoch_ms(value.event_time) AS event_time,
         value.type AS type, value.operation AS operation, value.amount AS amount,
         value.balance AS balance, value.k_symbol AS k_symbol,
         epoch_ms(value.event_time - (value.event_time % 604800000 + 604800000) % 604800000) AS window_start
  FROM txn_topic
),
g AS (SELECT window_start, customer_id, count(*) AS transactions FROM t
      WHERE event_time IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL)
SELECT window_start, CAST(rank AS INTEGER) AS rank, customer_id, transactions FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY transactions DESC, customer_id ASC) AS rank FROM g)
WHERE rank <= 10
