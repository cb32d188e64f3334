SELECT year_release, count(*) AS games,
       count(*) FILTER (WHERE item_id IN (SELECT item_id FROM clean_reviews)) AS reviewed,
       count(*) FILTER (WHERE item_id IN (SELECT item_id FROM clean_playtime)) AS played
FROM extract_games GROUP BY year_release
