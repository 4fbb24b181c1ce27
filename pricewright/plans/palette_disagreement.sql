-- Colour pairs whose segment differs between table and palette document, or that one side lacks.
WITH doc AS (
    SELECT b.key AS brand, c.key AS color, c.value ->> '$' AS segment
    FROM mapping_documents d, json_each(d.body) b, json_each(b.value) c
    WHERE d.doc_name = 'brand_palette'
)
SELECT DISTINCT coalesce(t.brand, doc.brand) AS brand, coalesce(t.color, doc.color) AS color,
       t.color_segment AS table_segment, doc.segment AS document_segment
FROM color_segments t FULL OUTER JOIN doc ON t.brand = doc.brand AND t.color = doc.color
WHERE t.color_segment IS DISTINCT FROM doc.segment
