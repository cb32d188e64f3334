SELECT genre, positive, neutral, negative,
       CASE WHEN positive + negative > 0 THEN CAST(positive AS DOUBLE) / (positive + negative) END AS positive_share
FROM (SELECT gg.genre, count(*) FILTER (WHERE sentiment = 2) AS positive,
       count(*) FILTER (WHERE sentiment = 1) AS neutral,
       count(*) FILTER (WHERE sentiment = 0) AS negative
      FROM clean_reviews r JOIN extract_game_genres gg USING (item_id) GROUP BY gg.genre)
