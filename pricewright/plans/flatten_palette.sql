-- The palette document as (brand, color, segment) rows.
SELECT b.key AS brand, c.key AS color, c.value ->> '$' AS color_segment
FROM mapping_documents d, json_each(d.body) b, json_each(b.value) c
WHERE d.doc_name = 'brand_palette'
