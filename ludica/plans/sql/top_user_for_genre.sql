SELECT genre, user_id, CAST(minutes // 60 AS BIGINT) AS hours FROM 
(SELECT genre, user_id, minutes FROM (
  SELECT genre, user_id, minutes,
         row_number() OVER (PARTITION BY genre ORDER BY minutes DESC, user_id ASC) AS rn
  FROM (SELECT gg.genre, p.user_id, CAST(COALESCE(sum(p.playtime), 0) AS BIGINT) AS minutes
        FROM clean_playtime p JOIN extract_game_genres gg USING (item_id)
        GROUP BY gg.genre, p.user_id)) WHERE rn = 1)
