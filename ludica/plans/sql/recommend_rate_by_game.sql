SELECT item_id, item_name, reviews, recommended, not_recommended,
       CASE WHEN recommended + not_recommended > 0
            THEN CAST(recommended AS DOUBLE) / (recommended + not_recommended) END AS recommend_share
FROM (SELECT item_id, count(*) AS reviews, count(*) FILTER (WHERE recommend) AS recommended,
             count(*) FILTER (WHERE NOT recommend) AS not_recommended
      FROM clean_reviews GROUP BY item_id) LEFT JOIN extract_games USING (item_id)
