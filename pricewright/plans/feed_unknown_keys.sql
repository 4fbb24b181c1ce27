-- Element keys outside the 18 mapped report keys.
WITH usable AS (
    SELECT response_id, body -> '$.query_result.data.rows' AS rows
    FROM feed_responses
    WHERE json_valid(body) AND json_type(body, '$.query_result.data.rows') = 'ARRAY'
), elements AS (
    SELECT u.response_id, e.value AS element
    FROM usable u, json_each(u.rows) e
), keys AS (
    SELECT response_id, unnest(json_keys(element)) AS key_name
    FROM elements
    WHERE json_type(element) = 'OBJECT'
)
SELECT key_name, count(*) AS elements, count(DISTINCT response_id) AS responses, min(response_id) AS first_response
FROM keys
WHERE key_name NOT IN ('เลขที่สัญญา', 'ประเภทสัญญา', 'ประเภท', 'ยี่ห้อ', 'รุ่น', 'ขนาด', 'สี', 'ฮาร์ดแวร์', 'วัสดุ', 'ปี',
                       'holodc', 'ชื่อ', 'นามสกุล', 'วงเงินอนุมัติ', 'วันที่โอน', 'โปรโมชั่นโค้ด', 'รายละเอียด', 'รูปภาพ')
GROUP BY key_name
