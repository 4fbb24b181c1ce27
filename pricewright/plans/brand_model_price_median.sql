-- Exact quartiles of eligible actual prices per normalised brand and model.
SELECT upper(trim(brand)) AS brand, upper(trim(model)) AS model, count(*) AS rows,
       quantile_cont(actual_price, 0.5) AS median_price,
       quantile_cont(actual_price, 0.25) AS p25_price,
       quantile_cont(actual_price, 0.75) AS p75_price
FROM contract_records
WHERE status = 1 AND actualprice_status = 1 AND actual_price > 0
GROUP BY 1, 2
