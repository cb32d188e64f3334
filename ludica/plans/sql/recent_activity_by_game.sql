SELECT CAST(row_number() OVER (ORDER BY minutes_2weeks DESC, item_id ASC) AS INTEGER) AS rank,
       item_id, item_name, players, minutes_2weeks
FROM (SELECT item_id, count(*) AS players, CAST(sum(m) AS BIGINT) AS minutes_2weeks
      FROM (SELECT item_id, user_id, max(playtime_2weeks) AS m FROM latest_library_snapshot
            WHERE playtime_2weeks > 0 AND item_id IN (SELECT item_id FROM extract_games) GROUP BY 1, 2)
      GROUP BY item_id) LEFT JOIN extract_games USING (item_id)
