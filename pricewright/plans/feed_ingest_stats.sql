-- Source, skipped, duplicate, upserted, inserted and updated counts of the full batch.
WITH usable AS (
    SELECT response_id, body -> '$.query_result.data.rows' AS rows
    FROM feed_responses
    WHERE json_valid(body) AND json_type(body, '$.query_result.data.rows') = 'ARRAY'
), elements AS (
    SELECT nullif(trim(json_extract_string(e.value, '$."เลขที่สัญญา"'),
                       chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31)
                       || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195)
                       || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202)
                       || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), '') AS contract_no
    FROM usable u, json_each(u.rows) e
), c AS (
    SELECT count(*) AS source, count(*) FILTER (WHERE contract_no IS NULL) AS skipped,
           count(DISTINCT contract_no) AS upserted
    FROM elements
), u AS (
    SELECT count(*) AS updated
    FROM (SELECT DISTINCT contract_no FROM elements WHERE contract_no IS NOT NULL) k
    WHERE k.contract_no IN (SELECT contract_no FROM feed_target)
)
SELECT source, skipped, source - skipped - upserted AS duplicates, upserted, upserted - updated AS inserted, updated
FROM c, u
