-- Effective price audit of active bag loans.
WITH a AS (
    SELECT coalesce(CAST(actual_price AS DECIMAL(20, 2)), estimate_amount) AS amount
    FROM loan_records WHERE status = 1 AND type = 'Bag'
)
SELECT count(*) AS total_rows, count(*) FILTER (WHERE amount IS NULL) AS null_count,
       count(*) FILTER (WHERE amount = 0) AS zero_count,
       count(*) FILTER (WHERE amount IS NOT NULL AND amount <> 0) AS usable_count
FROM a
