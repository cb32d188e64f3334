SELECT l.genre, l.year_release, l.games,
       COALESCE(p.games_played, 0) AS games_played, COALESCE(p.players, 0) AS players,
       CAST(COALESCE(p.minutes, 0) AS BIGINT) AS minutes, CAST(COALESCE(p.minutes, 0) // 60 AS BIGINT) AS hours
FROM (SELECT gg.genre, g.year_release, count(*) AS games
      FROM extract_game_genres gg JOIN extract_games g USING (item_id) GROUP BY 1, 2) l
LEFT JOIN (SELECT gg.genre, g.year_release, count(DISTINCT c.item_id) AS games_played,
                  count(DISTINCT c.user_id) AS players, sum(c.playtime) AS minutes
           FROM clean_playtime c JOIN extract_games g USING (item_id)
           JOIN extract_game_genres gg USING (item_id) GROUP BY 1, 2) p
  USING (genre, year_release)
