SELECT * FROM clean_playtime
