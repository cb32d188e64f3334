SELECT genre, year_release, minutes FROM (
  SELECT genre, year_release, minutes,
         row_number() OVER (PARTITION BY genre ORDER BY minutes DESC, year_release ASC) AS rn
  FROM (SELECT gg.genre, g.year_release, CAST(COALESCE(sum(p.playtime), 0) AS BIGINT) AS minutes
        FROM clean_playtime p JOIN extract_games g USING (item_id)
        JOIN extract_game_genres gg USING (item_id)
        GROUP BY gg.genre, g.year_release)) WHERE rn = 1
