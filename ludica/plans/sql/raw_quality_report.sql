SELECT 'game_catalog' AS "table", 'all_null' AS "check",
       count(*) FILTER (WHERE id IS NULL AND app_name IS NULL AND release_date IS NULL AND genres IS NULL) AS n_rows
FROM game_catalog
UNION ALL
SELECT 'game_catalog', 'null_id',
       count(*) FILTER (WHERE id IS NULL AND NOT (app_name IS NULL AND release_date IS NULL AND genres IS NULL))
FROM game_catalog
UNION ALL
SELECT 'game_catalog', 'repeated_id', COALESCE(sum(n - 1), 0)
FROM (SELECT id, count(*) AS n FROM game_catalog WHERE id IS NOT NULL GROUP BY id)
UNION ALL
SELECT 'game_catalog', 'unknown_year', count(*) FROM extract_games WHERE year_release = 0
UNION ALL
SELECT 'user_reviews', 'repeated_record', COALESCE(sum(n - 1), 0)
FROM (SELECT count(*) AS n FROM user_reviews GROUP BY user_id, user_url, reviews, crawled_at)
UNION ALL
SELECT 'user_reviews', 'empty_reviews', count(*) FILTER (WHERE len(reviews) = 0) FROM user_reviews
UNION ALL
SELECT 'user_libraries', 'repeated_record', COALESCE(sum(n - 1), 0)
FROM (SELECT count(*) AS n FROM user_libraries GROUP BY user_id, items_count, platform_id, user_url, items, crawled_at)
UNION ALL
SELECT 'user_libraries', 'count_mismatch', count(*) FILTER (WHERE items_count IS DISTINCT FROM len(items))
FROM user_libraries
