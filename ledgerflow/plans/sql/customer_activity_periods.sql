-- Active periods of each customer, parted by 30 days or more without a transaction.
WITH t AS (
  SELECT DISTINCT seq, value.customer_id AS customer_id, value.event_time AS ms
  FROM txn_topic WHERE value.customer_id IS NOT NULL AND value.event_time IS NOT NULL
),
s AS (SELECT *, ms - lag(ms) OVER (PARTITION BY customer_id ORDER BY ms, seq) AS silent FROM t),
p AS (
  SELECT *, count(*) FILTER (silent IS NULL OR silent >= 2592000000) OVER (PARTITION BY customer_id ORDER BY ms, seq) AS period
  FROM s
)
SELECT customer_id, epoch_ms(min(ms)) AS active_from, epoch_ms(max(ms)) AS active_to, count(*) AS transactions,
       max(silent) FILTER (silent >= 2592000000) AS silent_before_ms,
       (SELECT max(ms) FROM t) - max(ms) >= 2592000000 AS ended
FROM p GROUP BY customer_id, period
