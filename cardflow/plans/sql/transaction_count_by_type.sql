SELECT txn_type, CAST(count(*) AS BIGINT) AS n FROM transactions GROUP BY txn_type ORDER BY n DESC, txn_type NULLS FIRST
