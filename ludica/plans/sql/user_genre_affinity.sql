SELECT user_id, genre, minutes, CAST(minutes AS DOUBLE) / total AS share
FROM (SELECT p.user_id, gg.genre, CAST(sum(p.playtime) AS BIGINT) AS minutes
      FROM clean_playtime p JOIN extract_game_genres gg USING (item_id) GROUP BY 1, 2)
JOIN (SELECT user_id AS player, sum(playtime) AS total FROM clean_playtime
      WHERE item_id IN (SELECT item_id FROM extract_game_genres) GROUP BY user_id)
  ON user_id IS NOT DISTINCT FROM player
WHERE minutes > 0
