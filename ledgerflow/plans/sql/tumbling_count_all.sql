-- Transactions per 7-day window across customers.
WITH t AS (
  SELECT DISTINCT seq, key, message_time,
         value.transaction_id AS transaction_id, value.account_id AS account_id,
         value.customer_id AS customer_id, epoch_ms(value.event_time) AS event_time,
         value.type AS type, value.operation AS operation, value.amount AS amount,
         value.balance AS balance, value.k_symbol AS k_symbol,
         epoch_ms(value.event_time - (value.event_time % 604800000 + 604800000) % 604800000) AS window_start
  FROM txn_topic
),
g AS (SELECT window_start, window_start + INTERVAL 7 DAY AS window_end, count(*) AS transactions
      FROM t WHERE event_time IS NOT NULL GROUP BY window_start)
SELECT window_start, window_end, transactions,
       '[' || strftime(window_start, '%Y-%m-%d %H:%M:%S') || '.' || coalesce(nullif(rtrim(strftime(window_start, '%g'), '0'), ''), '0') || ' ' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || '.' || coalesce(nullif(rtrim(strftime(window_end, '%g'), '0'), ''), '0') || ']: ' || CAST(transactions AS VARCHAR) AS line
FROM g
