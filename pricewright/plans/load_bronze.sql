-- Eligible contracts with the 16 bronze columns.
SELECT contract_num, transaction_date, form_id, brand, model, sub_model, size, color, hardware, material,
       picture_url, condition, year_stamp_holo_dc, product_year, estimate_amount, actual_price
FROM contract_records
WHERE status = 1 AND actualprice_status = 1 AND actual_price > 0
