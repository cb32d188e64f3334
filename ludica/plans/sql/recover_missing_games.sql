WITH plays AS (SELECT * FROM extract_playtime WHERE playtime >= 60 OR playtime IS NULL),
missing AS (SELECT item_id FROM (SELECT item_id FROM extract_playtime UNION SELECT item_id FROM extract_reviews)
            WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM extract_games)),
holders AS (SELECT CASE WHEN regexp_full_match(e.item_id, '[0-9]+') THEN TRY_CAST(e.item_id AS BIGINT) END AS item_id,
                   e.item_name AS item_name, count(DISTINCT user_id) AS users
            FROM (SELECT user_id, unnest(items) AS e FROM user_libraries) WHERE e.item_name IS NOT NULL GROUP BY 1, 2)
SELECT item_id,
       (SELECT item_name FROM holders h WHERE h.item_id = m.item_id ORDER BY users DESC, item_name LIMIT 1) AS item_name,
       (SELECT count(DISTINCT user_id) FROM plays p WHERE p.item_id = m.item_id) AS players,
       (SELECT count(*) FROM plays p WHERE p.item_id = m.item_id) AS plays,
       (SELECT CAST(COALESCE(sum(playtime), 0) AS BIGINT) FROM plays p WHERE p.item_id = m.item_id) AS minutes,
       (SELECT count(*) FROM extract_reviews r WHERE r.item_id = m.item_id) AS reviews
FROM missing m
