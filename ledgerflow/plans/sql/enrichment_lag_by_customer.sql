-- How long transactions waited for their customer's first version, in messages.
WITH t AS (SELECT DISTINCT seq, value.customer_id AS customer_id FROM txn_topic),
f AS (SELECT value.customer_id AS customer_id, min(seq) AS first_version_seq FROM customer_topic GROUP BY 1)
SELECT customer_id, first_version_seq, count(*) AS waiting, min(first_version_seq - seq) AS min_lag,
       max(first_version_seq - seq) AS max_lag, avg(first_version_seq - seq) AS avg_lag
FROM t JOIN f USING (customer_id) WHERE seq < first_version_seq
GROUP BY customer_id, first_version_seq
