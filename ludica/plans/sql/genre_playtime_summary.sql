SELECT gg.genre, count(DISTINCT gg.item_id) AS games,
       count(DISTINCT p.item_id) AS games_played, count(DISTINCT p.user_id) AS players,
       CAST(COALESCE(sum(p.playtime), 0) AS BIGINT) AS minutes,
       CAST(COALESCE(sum(p.playtime), 0) // 60 AS BIGINT) AS hours,
       avg(p.playtime) AS avg_minutes
FROM extract_game_genres gg LEFT JOIN clean_playtime p USING (item_id) GROUP BY gg.genre
