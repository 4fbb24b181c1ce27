-- Form ids entered more than once, with distinct versions and eligible rows.
WITH v AS (
    SELECT form_id, count(*) AS n,
           bool_or(status = 1 AND actualprice_status = 1 AND actual_price > 0) AS eligible
    FROM contract_records
    WHERE form_id IS NOT NULL
    GROUP BY contract_num, transaction_date, form_id, brand, model, sub_model, size, color, hardware, material,
             picture_url, condition, year_stamp_holo_dc, product_year, estimate_amount, actual_price, status,
             actualprice_status
)
SELECT form_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions,
       CAST(sum(CASE WHEN eligible THEN n ELSE 0 END) AS BIGINT) AS eligible_rows
FROM v
GROUP BY form_id
HAVING sum(n) >= 2
