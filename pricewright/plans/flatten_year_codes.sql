-- The year-code document as (shape_type, letter, year) rows.
SELECT s.key AS shape_type, l.key AS letter, CAST(l.value AS INTEGER) AS year
FROM mapping_documents d, json_each(d.body) s, json_each(s.value) l
WHERE d.doc_name = 'year_code_map'
