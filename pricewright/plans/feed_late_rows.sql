-- Elements with a contract number dated before the window their response asked for.
WITH usable AS (
    SELECT response_id, date_from, body -> '$.query_result.data.rows' AS rows
    FROM feed_responses
    WHERE json_valid(body) AND json_type(body, '$.query_result.data.rows') = 'ARRAY'
), elements AS (
    SELECT u.response_id, u.date_from, CAST(e.key AS INTEGER) AS position,
           trim(json_extract_string(e.value, '$."เลขที่สัญญา"'), {ws}) AS key_text,
           trim(json_extract_string(e.value, '$."วันที่โอน"'), {ws}) AS date_text
    FROM usable u, json_each(u.rows) e
), parsed AS (
    SELECT response_id, date_from, position, nullif(key_text, '') AS contract_no,
           coalesce(
               CASE WHEN regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                    THEN CAST(try_strptime(date_text, '%d/%m/%Y') AS DATE) END,
               CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                    THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) END) AS transfer_date
    FROM elements
)
SELECT response_id, position, contract_no, transfer_date, date_from,
       CAST(date_diff('day', transfer_date, date_from) AS INTEGER) AS days_late
FROM parsed
WHERE contract_no IS NOT NULL AND transfer_date < date_from
