-- Active bag loans.
SELECT form_id, contract_num, type, brand, status FROM loan_records WHERE status = 1 AND type = 'Bag'
