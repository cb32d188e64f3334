WITH makers AS (SELECT item_id, c.developer FROM first_listings JOIN game_catalog c USING (line_no)),
players AS (SELECT developer, count(DISTINCT user_id) AS players, count(DISTINCT item_id) AS games_played,
                   COALESCE(sum(playtime), 0) AS minutes
            FROM clean_playtime JOIN makers USING (item_id) GROUP BY developer),
judged AS (SELECT developer, count(*) AS reviews, count(*) FILTER (WHERE sentiment = 2) AS p,
                  count(*) FILTER (WHERE sentiment = 0) AS n
           FROM clean_reviews JOIN makers USING (item_id) GROUP BY developer)
SELECT m.developer, m.games, COALESCE(games_played, 0) AS games_played, COALESCE(players, 0) AS players,
       CAST(COALESCE(minutes, 0) AS BIGINT) AS minutes, COALESCE(reviews, 0) AS reviews,
       CASE WHEN p + n > 0 THEN CAST(p AS DOUBLE) / (p + n) END AS positive_share
FROM (SELECT developer, count(*) AS games FROM makers GROUP BY developer) m
LEFT JOIN players pl ON pl.developer IS NOT DISTINCT FROM m.developer
LEFT JOIN judged j ON j.developer IS NOT DISTINCT FROM m.developer
