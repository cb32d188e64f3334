SELECT user_id, count(*) AS owned, count(*) FILTER (WHERE m > 0) AS played,
       CAST(COALESCE(sum(m), 0) AS BIGINT) AS minutes, CAST(COALESCE(sum(m), 0) // 60 AS BIGINT) AS hours
FROM (SELECT user_id, item_id, max(playtime_forever) AS m FROM latest_library_snapshot GROUP BY 1, 2)
GROUP BY user_id
