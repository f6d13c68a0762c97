edits AS (SELECT DISTINCT seq, ssn, field, submitted_at FROM checked WHERE reject_reason IS NULL)
SELECT e.seq, e.ssn, e.field, e.submitted_at, count(*) AS n, CAST(sum(t.amount) AS DECIMAL(28,2)) AS total
FROM edits e JOIN transactions_arrival t ON t.ssn = e.ssn AND t.txn_date BETWEEN CAST(e.submitted_at AS DATE) AND CAST(e.submitted_at AS DATE) + 3
WHERE t.ingested_at < CAST(t.txn_date + INTERVAL 4 DAY AS TIMESTAMP)
GROUP BY ALL
