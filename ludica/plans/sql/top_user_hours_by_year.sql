SELECT genre, user_id, year_release,
       CAST(row_number() OVER (PARTITION BY genre ORDER BY year_release DESC) AS INTEGER) AS rank, hours
FROM 
(SELECT t.genre, t.user_id, g.year_release,
        CAST(COALESCE(sum(p.playtime), 0) // 60 AS BIGINT) AS hours
 FROM 
(SELECT genre, user_id, minutes FROM (
  SELECT genre, user_id, minutes,
         row_number() OVER (PARTITION BY genre ORDER BY minutes DESC, user_id ASC) AS rn
  FROM (SELECT gg.genre, p.user_id, CAST(COALESCE(sum(p.playtime), 0) AS BIGINT) AS minutes
        FROM clean_playtime p JOIN extract_game_genres gg USING (item_id)
        GROUP BY gg.genre, p.user_id)) WHERE rn = 1) t
 JOIN clean_playtime p ON p.user_id = t.user_id
 JOIN extract_game_genres gg ON gg.item_id = p.item_id AND gg.genre = t.genre
 JOIN extract_games g ON g.item_id = p.item_id
 GROUP BY t.genre, t.user_id, g.year_release)
