-- Eligible contracts' colour keys with no colour segment.
SELECT upper(c.brand) AS brand_key, upper(c.color) AS color_key, count(*) AS rows
FROM contract_records c
WHERE c.status = 1 AND c.actualprice_status = 1 AND c.actual_price > 0
  AND NOT EXISTS (SELECT 1 FROM color_segments s
                  WHERE upper(s.brand) = upper(c.brand) AND upper(s.color) = upper(c.color))
GROUP BY 1, 2
