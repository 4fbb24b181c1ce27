-- Rows left and removed by each eligibility rule in order.
WITH c AS (
    SELECT count(*) AS source,
           count(*) FILTER (WHERE status = 1) AS s1,
           count(*) FILTER (WHERE status = 1 AND actualprice_status = 1) AS s2,
           count(*) FILTER (WHERE status = 1 AND actualprice_status = 1 AND actual_price > 0) AS s3
    FROM contract_records
)
SELECT 'source' AS stage, source AS rows, 0 AS dropped FROM c
UNION ALL SELECT 'status', s1, source - s1 FROM c
UNION ALL SELECT 'price_status', s2, s1 - s2 FROM c
UNION ALL SELECT 'price', s3, s2 - s3 FROM c
