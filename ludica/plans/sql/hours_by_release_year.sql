SELECT g.year_release, CAST(COALESCE(sum(p.playtime), 0) AS BIGINT) AS minutes,
       CAST(COALESCE(sum(p.playtime), 0) // 60 AS BIGINT) AS hours,
       count(DISTINCT p.user_id) AS players, count(DISTINCT p.item_id) AS games
FROM clean_playtime p JOIN extract_games g USING (item_id) GROUP BY g.year_release
