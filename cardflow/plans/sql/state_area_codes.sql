SELECT region AS state_code, CAST(max(area_code) AS BIGINT) AS area_code FROM area_codes GROUP BY region
