SELECT field, reject_reason, CAST(count(*) AS BIGINT) AS n FROM checked GROUP BY field, reject_reason
