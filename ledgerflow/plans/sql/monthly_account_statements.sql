-- Each account's months from its first to its last, with balances and money in and out.
WITH d AS (
  SELECT seq, value.account_id AS account_id, epoch_ms(value.event_time) AS event_time, value.type AS type,
         value.amount::DECIMAL(38, 8) AS amount, value.balance AS balance
  FROM txn_topic WHERE value.transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY value.transaction_id ORDER BY seq) = 1
),
t AS (SELECT *, date_trunc('month', event_time)::DATE AS month FROM d WHERE account_id IS NOT NULL AND event_time IS NOT NULL),
m AS (
  SELECT account_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM t GROUP BY account_id
),
s AS (
  SELECT m.account_id, m.month, count(t.seq) AS transactions,
         coalesce(sum(amount) FILTER (type = 'Credit'), 0)::DOUBLE AS money_in,
         coalesce(sum(amount) FILTER (type = 'Debit'), 0)::DOUBLE AS money_out,
         (SELECT balance FROM t b WHERE b.account_id = m.account_id AND b.month <= m.month AND b.balance IS NOT NULL
          ORDER BY b.event_time DESC, b.seq DESC LIMIT 1) AS closing_balance
  FROM m LEFT JOIN t ON t.account_id = m.account_id AND t.month = m.month GROUP BY m.account_id, m.month
)
SELECT *, lag(closing_balance) OVER (PARTITION BY account_id ORDER BY month) AS opening_balance FROM s
