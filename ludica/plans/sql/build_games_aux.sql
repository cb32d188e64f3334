SELECT * FROM build_games_aux
