SELECT user_id, genre, minutes, CAST(minutes AS DOUBLE) / total AS share FROM (
  SELECT user_id, genre, minutes,
         row_number() OVER (PARTITION BY user_id ORDER BY minutes DESC, genre ASC) AS rn
  FROM (SELECT p.user_id, gg.genre, CAST(COALESCE(sum(p.playtime), 0) AS BIGINT) AS minutes
        FROM clean_playtime p JOIN extract_game_genres gg USING (item_id) GROUP BY 1, 2)
  WHERE minutes > 0)
JOIN (SELECT user_id, sum(playtime) AS total FROM clean_playtime
      WHERE item_id IN (SELECT item_id FROM extract_game_genres) GROUP BY user_id) USING (user_id)
WHERE rn = 1
