SELECT id, count(*) AS n_lines, CASE WHEN id IS NOT NULL THEN min(line_no) END AS first_line_no,
       count(DISTINCT {'n': app_name, 'd': release_date, 'g': genres}) AS n_variants
FROM game_catalog
WHERE NOT (id IS NULL AND app_name IS NULL AND release_date IS NULL AND genres IS NULL)
GROUP BY id HAVING id IS NULL OR count(*) >= 2
