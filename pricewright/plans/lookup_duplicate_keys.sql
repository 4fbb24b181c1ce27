-- Colour keys held by two or more lookup rows.
SELECT upper(brand) AS brand_key, upper(color) AS color_key, count(*) AS rows,
       count(DISTINCT color_segment) AS segments
FROM color_segments
GROUP BY 1, 2
HAVING count(*) >= 2
