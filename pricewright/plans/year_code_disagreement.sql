-- Year-code pairs whose year differs between table and document, or that one side lacks.
WITH doc AS (
    SELECT s.key AS shape_type, l.key AS letter, CAST(l.value AS INTEGER) AS year
    FROM mapping_documents d, json_each(d.body) s, json_each(s.value) l
    WHERE d.doc_name = 'year_code_map'
)
SELECT coalesce(t.shape_type, doc.shape_type) AS shape_type, coalesce(t.letter, doc.letter) AS letter,
       t.year AS table_year, doc.year AS document_year
FROM year_codes t FULL OUTER JOIN doc ON t.shape_type = doc.shape_type AND t.letter = doc.letter
WHERE t.year IS DISTINCT FROM doc.year
