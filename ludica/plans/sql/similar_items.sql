WITH targets AS (SELECT item_id FROM item_features)
SELECT s.item_id, CAST(rn AS INTEGER) AS rank, s.similar_id, g.item_name, s.similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY round(similarity, 9) DESC, similar_id ASC) AS rn
  FROM 
(SELECT a.item_id, b.item_id AS similar_id,
        (len(list_intersect(a.genres, b.genres)) + a.sentiment * b.sentiment + a.playtime * b.playtime)
        / (sqrt(len(a.genres) + a.sentiment * a.sentiment + a.playtime * a.playtime)
           * sqrt(len(b.genres) + b.sentiment * b.sentiment + b.playtime * b.playtime)) AS similarity
 FROM item_features a JOIN item_features b
   ON a.item_id <> b.item_id AND len(list_intersect(a.genres, b.genres)) > 0
 WHERE a.item_id IN (SELECT item_id FROM targets))) s LEFT JOIN extract_games g ON g.item_id = s.similar_id WHERE rn <= 5
