-- Report elements whose contract number is missing, NULL or blank.
WITH usable AS (
    SELECT response_id, body -> '$.query_result.data.rows' AS rows
    FROM feed_responses
    WHERE json_valid(body) AND json_type(body, '$.query_result.data.rows') = 'ARRAY'
), elements AS (
    SELECT u.response_id, CAST(e.key AS INTEGER) AS position,
           json_extract_string(e.value, '$."เลขที่สัญญา"') AS raw_key
    FROM usable u, json_each(u.rows) e
)
SELECT response_id, position, raw_key
FROM elements
WHERE raw_key IS NULL
   OR trim(raw_key, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31)
                    || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195)
                    || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202)
                    || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) = ''
