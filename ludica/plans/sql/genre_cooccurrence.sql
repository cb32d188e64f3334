SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS games
FROM extract_game_genres a JOIN extract_game_genres b
  ON a.item_id = b.item_id AND a.genre < b.genre
GROUP BY 1, 2
