SELECT * FROM 
(SELECT item_id, avg_playtime,
        CASE WHEN avg_playtime > 0 THEN ln(avg_playtime) END AS log_avg_playtime,
        CASE WHEN avg_playtime > 0 AND avg_playtime < 2000 THEN ln(avg_playtime) END AS log_avg_trimmed
 FROM (SELECT item_id, avg(playtime) AS avg_playtime FROM clean_playtime GROUP BY item_id))
