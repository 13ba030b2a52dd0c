-- Rows the weekly count drops because their window had closed.
WITH t AS (
  SELECT DISTINCT seq, key, message_time,
         value.transaction_id AS transaction_id, value.account_id AS account_id,
         value.customer_id AS customer_id, epoch_ms(value.event_time) AS event_time,
         value.type AS type, value.operation AS operation, value.amount AS amount,
         value.balance AS balance, value.k_symbol AS k_symbol,
         epoch_ms(value.event_time - (value.event_time % 604800000 + 604800000) % 604800000) AS window_start
  FROM txn_topic
),
r AS (
  SELECT *, max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM t WHERE event_time IS NOT NULL),
d AS (
  SELECT *, window_start + INTERVAL 7 DAY AS window_end, prior_max - INTERVAL 5 SECOND AS watermark,
         coalesce(window_start + INTERVAL 7 DAY <= prior_max - INTERVAL 5 SECOND, false) AS dropped,
         coalesce(event_time < prior_max - INTERVAL 5 SECOND, false) AS late
  FROM r)
SELECT seq, customer_id, event_time, window_start, watermark FROM d WHERE dropped
