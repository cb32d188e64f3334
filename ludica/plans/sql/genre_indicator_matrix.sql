SELECT s.item_id, v.genre, list_contains(s.genres, v.genre) AS has_genre
FROM (SELECT item_id, list(genre) AS genres FROM extract_game_genres GROUP BY item_id) s,
     (SELECT DISTINCT genre FROM extract_game_genres) v
