SELECT 'playtime' AS "table", 'short_play' AS reason, count(*) AS n_rows FROM extract_playtime WHERE playtime < 60
UNION ALL
SELECT 'playtime', 'unknown_game', count(*) FROM extract_playtime
WHERE (playtime >= 60 OR playtime IS NULL) AND item_id NOT IN (SELECT item_id FROM extract_games)
UNION ALL
SELECT 'reviews', 'unknown_game', count(*) FROM label_review_sentiment
WHERE item_id IS NULL OR item_id NOT IN (SELECT item_id FROM extract_games)
