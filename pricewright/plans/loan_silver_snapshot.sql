-- Silver loans: active bag loans, 14 columns, amounts as whole numbers.
SELECT contract_num, form_id, brand, model, sub_model, size, color, hardware, material, condition,
       year_stamp_holo_dc, product_year, CAST(estimate_amount AS BIGINT) AS estimate_amount,
       CAST(actual_price AS BIGINT) AS actual_price
FROM loan_records
WHERE status = 1 AND type = 'Bag'
