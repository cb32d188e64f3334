SELECT 'games' AS "table", count(*) AS n_rows FROM extract_games
UNION ALL SELECT 'game_genres', count(*) FROM extract_game_genres
UNION ALL SELECT 'playtime', count(*) FROM clean_playtime
UNION ALL SELECT 'reviews', count(*) FROM clean_reviews
UNION ALL SELECT 'games_aux', count(*) FROM build_games_aux
