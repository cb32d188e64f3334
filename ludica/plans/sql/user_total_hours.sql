SELECT user_id, CAST(COALESCE(sum(playtime), 0) AS BIGINT) AS minutes,
       CAST(COALESCE(sum(playtime), 0) // 60 AS BIGINT) AS hours, count(DISTINCT item_id) AS games
FROM clean_playtime GROUP BY user_id
