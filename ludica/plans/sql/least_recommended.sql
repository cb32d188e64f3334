SELECT year_review, CAST(rn AS INTEGER) AS rank, item_id, item_name, n_reviews FROM (
  SELECT c.*, g.item_name,
         row_number() OVER (PARTITION BY year_review ORDER BY n_reviews DESC, item_id ASC) AS rn
  FROM (SELECT year_review, item_id, count(*) AS n_reviews FROM clean_reviews
        WHERE recommend = false AND sentiment = 0 GROUP BY year_review, item_id) c
  LEFT JOIN extract_games g USING (item_id)) WHERE rn <= 3
