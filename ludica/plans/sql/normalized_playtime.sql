SELECT * FROM normalized_playtime
