-- Declared type and non-NULL count of every source-contract column.
SELECT position, "column", data_type, non_null, total
FROM (
    SELECT 1 AS position, 'contract_num' AS "column", 'string' AS data_type, count(contract_num) AS non_null, count(*) AS total FROM contract_records
    UNION ALL SELECT 2, 'transaction_date', 'timestamp_ntz', count(transaction_date), count(*) FROM contract_records
    UNION ALL SELECT 3, 'form_id', 'bigint', count(form_id), count(*) FROM contract_records
    UNION ALL SELECT 4, 'brand', 'string', count(brand), count(*) FROM contract_records
    UNION ALL SELECT 5, 'model', 'string', count(model), count(*) FROM contract_records
    UNION ALL SELECT 6, 'sub_model', 'string', count(sub_model), count(*) FROM contract_records
    UNION ALL SELECT 7, 'size', 'string', count(size), count(*) FROM contract_records
    UNION ALL SELECT 8, 'color', 'string', count(color), count(*) FROM contract_records
    UNION ALL SELECT 9, 'hardware', 'string', count(hardware), count(*) FROM contract_records
    UNION ALL SELECT 10, 'material', 'string', count(material), count(*) FROM contract_records
    UNION ALL SELECT 11, 'picture_url', 'string', count(picture_url), count(*) FROM contract_records
    UNION ALL SELECT 12, 'condition', 'string', count(condition), count(*) FROM contract_records
    UNION ALL SELECT 13, 'year_stamp_holo_dc', 'string', count(year_stamp_holo_dc), count(*) FROM contract_records
    UNION ALL SELECT 14, 'product_year', 'string', count(product_year), count(*) FROM contract_records
    UNION ALL SELECT 15, 'estimate_amount', 'bigint', count(estimate_amount), count(*) FROM contract_records
    UNION ALL SELECT 16, 'actual_price', 'bigint', count(actual_price), count(*) FROM contract_records
    UNION ALL SELECT 17, 'status', 'int', count(status), count(*) FROM contract_records
    UNION ALL SELECT 18, 'actualprice_status', 'int', count(actualprice_status), count(*) FROM contract_records
)
