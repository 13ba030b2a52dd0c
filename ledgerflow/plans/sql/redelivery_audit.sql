-- Transaction ids carried by two or more distinct seqs; identical when all copies agree.
WITH m AS (SELECT DISTINCT seq, key, value FROM txn_topic WHERE value.transaction_id IS NOT NULL)
SELECT value.transaction_id AS transaction_id, count(*) AS deliveries, min(seq) AS first_seq, max(seq) AS last_seq,
       count(DISTINCT struct_pack(k := key, v := value)) = 1 AS identical
FROM m GROUP BY value.transaction_id HAVING count(*) >= 2
