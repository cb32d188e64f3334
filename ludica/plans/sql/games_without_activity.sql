SELECT * FROM extract_games
WHERE item_id NOT IN (SELECT item_id FROM extract_playtime WHERE item_id IS NOT NULL)
  AND item_id NOT IN (SELECT item_id FROM extract_reviews WHERE item_id IS NOT NULL)
