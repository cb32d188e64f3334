SELECT item_id, count(*) AS owners, count(*) FILTER (WHERE NOT played) AS unplayed,
       CAST(count(*) FILTER (WHERE NOT played) AS DOUBLE) / count(*) AS unplayed_share
FROM (SELECT item_id, user_id, COALESCE(bool_or(playtime_forever > 0), false) AS played
      FROM latest_library_snapshot WHERE item_id IN (SELECT item_id FROM extract_games) GROUP BY 1, 2)
GROUP BY item_id
