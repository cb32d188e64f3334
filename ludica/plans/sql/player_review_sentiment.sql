WITH marked AS (
  SELECT item_id, sentiment, (user_id, item_id) IN (SELECT (user_id, item_id) FROM clean_playtime) AS player FROM clean_reviews
)
SELECT item_id, item_name, count(*) AS reviews, count(*) FILTER (WHERE player) AS player_reviews,
       CAST(count(*) FILTER (WHERE sentiment = 2) AS DOUBLE)
         / NULLIF(count(*) FILTER (WHERE sentiment <> 1), 0) AS positive_share,
       CAST(count(*) FILTER (WHERE player AND sentiment = 2) AS DOUBLE)
         / NULLIF(count(*) FILTER (WHERE player AND sentiment <> 1), 0) AS player_positive_share
FROM marked JOIN extract_games USING (item_id) GROUP BY item_id, item_name
