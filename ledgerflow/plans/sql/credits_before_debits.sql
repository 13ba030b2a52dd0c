-- Each debit with the credits of the same customer in the day before it.
WITH t AS (
  SELECT DISTINCT seq, key, message_time,
         value.transaction_id AS transaction_id, value.account_id AS account_id,
         value.customer_id AS customer_id, epoch_ms(value.event_time) AS event_time,
         value.type AS type, value.operation AS operation, value.amount AS amount,
         value.balance AS balance, value.k_symbol AS k_symbol,
         epoch_ms(value.event_time - (value.event_time % 604800000 + 604800000) % 604800000) AS window_start
  FROM txn_topic
)
SELECT d.seq, d.customer_id, d.event_time, d.amount, count(c.seq) AS credits, sum(c.amount::DECIMAL(38, 8))::DOUBLE AS credited,
       arg_max(c.seq, (c.event_time, c.seq)) AS last_credit_seq
FROM t d LEFT JOIN t c ON c.type = 'Credit' AND c.customer_id = d.customer_id
     AND c.event_time < d.event_time AND c.event_time > d.event_time - INTERVAL 1 DAY
WHERE d.type = 'Debit' GROUP BY ALL
