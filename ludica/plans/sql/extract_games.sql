SELECT * FROM extract_games
