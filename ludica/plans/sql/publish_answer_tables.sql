SELECT 'top_year_for_genre' AS "table", count(*) AS n_rows FROM (SELECT genre, year_release, minutes FROM (
  SELECT genre, year_release, minutes,
         row_number() OVER (PARTITION BY genre ORDER BY minutes DESC, year_release ASC) AS rn
  FROM (SELECT gg.genre, g.year_release, CAST(COALESCE(sum(p.playtime), 0) AS BIGINT) AS minutes
        FROM clean_playtime p JOIN extract_games g USING (item_id)
        JOIN extract_game_genres gg USING (item_id)
        GROUP BY gg.genre, g.year_release)) WHERE rn = 1)
UNION ALL
SELECT 'top_user_for_genre' AS "table", count(*) AS n_rows FROM (SELECT genre, user_id, CAST(minutes // 60 AS BIGINT) AS hours FROM 
(SELECT genre, user_id, minutes FROM (
  SELECT genre, user_id, minutes,
         row_number() OVER (PARTITION BY genre ORDER BY minutes DESC, user_id ASC) AS rn
  FROM (SELECT gg.genre, p.user_id, CAST(COALESCE(sum(p.playtime), 0) AS BIGINT) AS minutes
        FROM clean_playtime p JOIN extract_game_genres gg USING (item_id)
        GROUP BY gg.genre, p.user_id)) WHERE rn = 1))
UNION ALL
SELECT 'user_hours_by_year_map' AS "table", count(*) AS n_rows FROM (SELECT t.genre, t.user_id,
       COALESCE(m.hours_by_year, MAP {}::MAP(INTEGER, BIGINT)) AS hours_by_year
FROM 
(SELECT genre, user_id, minutes FROM (
  SELECT genre, user_id, minutes,
         row_number() OVER (PARTITION BY genre ORDER BY minutes DESC, user_id ASC) AS rn
  FROM (SELECT gg.genre, p.user_id, CAST(COALESCE(sum(p.playtime), 0) AS BIGINT) AS minutes
        FROM clean_playtime p JOIN extract_game_genres gg USING (item_id)
        GROUP BY gg.genre, p.user_id)) WHERE rn = 1) t LEFT JOIN (
  SELECT genre, map(list(year_release ORDER BY year_release), list(hours ORDER BY year_release)) AS hours_by_year
  FROM 
(SELECT t.genre, t.user_id, g.year_release,
        CAST(COALESCE(sum(p.playtime), 0) // 60 AS BIGINT) AS hours
 FROM 
(SELECT genre, user_id, minutes FROM (
  SELECT genre, user_id, minutes,
         row_number() OVER (PARTITION BY genre ORDER BY minutes DESC, user_id ASC) AS rn
  FROM (SELECT gg.genre, p.user_id, CAST(COALESCE(sum(p.playtime), 0) AS BIGINT) AS minutes
        FROM clean_playtime p JOIN extract_game_genres gg USING (item_id)
        GROUP BY gg.genre, p.user_id)) WHERE rn = 1) t
 JOIN clean_playtime p ON p.user_id = t.user_id
 JOIN extract_game_genres gg ON gg.item_id = p.item_id AND gg.genre = t.genre
 JOIN extract_games g ON g.item_id = p.item_id
 GROUP BY t.genre, t.user_id, g.year_release) GROUP BY genre) m USING (genre))
UNION ALL
SELECT 'most_recommended' AS "table", count(*) AS n_rows FROM (SELECT year_review, CAST(rn AS INTEGER) AS rank, item_id, item_name, n_reviews FROM (
  SELECT c.*, g.item_name,
         row_number() OVER (PARTITION BY year_review ORDER BY n_reviews DESC, item_id ASC) AS rn
  FROM (SELECT year_review, item_id, count(*) AS n_reviews FROM clean_reviews
        WHERE recommend = true AND sentiment IN (1, 2) GROUP BY year_review, item_id) c
  LEFT JOIN extract_games g USING (item_id)) WHERE rn <= 3)
UNION ALL
SELECT 'least_recommended' AS "table", count(*) AS n_rows FROM (SELECT year_review, CAST(rn AS INTEGER) AS rank, item_id, item_name, n_reviews FROM (
  SELECT c.*, g.item_name,
         row_number() OVER (PARTITION BY year_review ORDER BY n_reviews DESC, item_id ASC) AS rn
  FROM (SELECT year_review, item_id, count(*) AS n_reviews FROM clean_reviews
        WHERE recommend = false AND sentiment = 0 GROUP BY year_review, item_id) c
  LEFT JOIN extract_games g USING (item_id)) WHERE rn <= 3)
UNION ALL
SELECT 'sentiment_by_year' AS "table", count(*) AS n_rows FROM (SELECT g.year_release, count(*) FILTER (WHERE sentiment = 2) AS positive,
       count(*) FILTER (WHERE sentiment = 1) AS neutral,
       count(*) FILTER (WHERE sentiment = 0) AS negative
FROM clean_reviews r JOIN extract_games g USING (item_id) GROUP BY g.year_release)
UNION ALL
SELECT 'similar_items' AS "table", count(*) AS n_rows FROM (SELECT * FROM (SELECT * FROM (WITH targets AS (SELECT item_id FROM item_features)
SELECT s.item_id, CAST(rn AS INTEGER) AS rank, s.similar_id, g.item_name, s.similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY round(similarity, 9) DESC, similar_id ASC) AS rn
  FROM 
(SELECT a.item_id, b.item_id AS similar_id,
        (len(list_intersect(a.genres, b.genres)) + a.sentiment * b.sentiment + a.playtime * b.playtime)
        / (sqrt(len(a.genres) + a.sentiment * a.sentiment + a.playtime * a.playtime)
           * sqrt(len(b.genres) + b.sentiment * b.sentiment + b.playtime * b.playtime)) AS similarity
 FROM item_features a JOIN item_features b
   ON a.item_id <> b.item_id AND len(list_intersect(a.genres, b.genres)) > 0
 WHERE a.item_id IN (SELECT item_id FROM targets))) s LEFT JOIN extract_games g ON g.item_id = s.similar_id WHERE rn <= 5)))
