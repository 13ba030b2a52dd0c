-- Running share of each side over all credits and debits in seq order.
WITH t AS (
  SELECT DISTINCT seq, key, message_time,
         value.transaction_id AS transaction_id, value.account_id AS account_id,
         value.customer_id AS customer_id, epoch_ms(value.event_time) AS event_time,
         value.type AS type, value.operation AS operation, value.amount AS amount,
         value.balance AS balance, value.k_symbol AS k_symbol,
         epoch_ms(value.event_time - (value.event_time % 604800000 + 604800000) % 604800000) AS window_start
  FROM txn_topic
),
s AS (SELECT seq, CASE type WHEN 'Credit' THEN 'credits' ELSE 'debits' END AS side FROM t WHERE type IN ('Credit', 'Debit')),
r AS (
  SELECT seq, side,
         count(*) OVER (PARTITION BY side ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n,
         count(*) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
  FROM s)
SELECT seq, side, CAST(n AS DOUBLE) * CAST(100.0 AS DOUBLE) / CAST(total AS DOUBLE) AS share,
       'Total ' || side || ' ratio so far: ' || CAST(CAST(n AS DOUBLE) * CAST(100.0 AS DOUBLE) / CAST(total AS DOUBLE) AS VARCHAR) AS line
FROM r
