SELECT genre, CAST(rn AS INTEGER) AS rank, item_id, item_name, players FROM (
  SELECT gg.genre, c.item_id, c.players,
         row_number() OVER (PARTITION BY gg.genre ORDER BY c.players DESC, c.item_id ASC) AS rn
  FROM (SELECT item_id, count(DISTINCT user_id) AS players FROM clean_playtime GROUP BY item_id) c
  JOIN extract_game_genres gg USING (item_id)) LEFT JOIN extract_games USING (item_id) WHERE rn <= 10
