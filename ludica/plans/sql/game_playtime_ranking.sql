SELECT CAST(row_number() OVER (ORDER BY avg_playtime DESC NULLS FIRST, item_id ASC) AS INTEGER) AS rank,
       item_id, item_name, avg_playtime, plays
FROM (SELECT item_id, avg(playtime) AS avg_playtime, count(*) AS plays FROM clean_playtime GROUP BY item_id)
LEFT JOIN extract_games USING (item_id)
