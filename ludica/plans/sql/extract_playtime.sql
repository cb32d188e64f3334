SELECT * FROM extract_playtime
