-- Landed responses with no usable rows, with the reason.
SELECT response_id, requested_at,
    CASE
        WHEN NOT json_valid(body) THEN 'unparseable'
        WHEN coalesce(json_type(body, '$.query_result.data.rows'), '') <> 'ARRAY' THEN 'no_rows'
        ELSE 'empty'
    END AS reason
FROM feed_responses
WHERE NOT json_valid(body)
   OR coalesce(json_type(body, '$.query_result.data.rows'), '') <> 'ARRAY'
   OR json_array_length(body, '$.query_result.data.rows') = 0
