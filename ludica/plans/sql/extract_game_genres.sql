SELECT * FROM extract_game_genres
