WITH crawls AS (
  SELECT user_id, item_id, crawled_at, max(minutes) AS minutes FROM (
    SELECT user_id, timezone('UTC', crawled_at) AS crawled_at, e.playtime_forever AS minutes,
           CASE WHEN regexp_full_match(e.item_id, '[0-9]+') THEN TRY_CAST(e.item_id AS BIGINT) END AS item_id
    FROM (SELECT user_id, crawled_at, unnest(items) AS e FROM user_libraries))
  WHERE minutes IS NOT NULL AND item_id IN (SELECT item_id FROM extract_games) GROUP BY 1, 2, 3
),
gains AS (
  SELECT *, minutes - max(minutes) OVER (PARTITION BY user_id, item_id ORDER BY crawled_at
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gain FROM crawls
)
SELECT CAST(date_trunc('week', crawled_at) AS DATE) AS week, item_id, item_name, count(DISTINCT user_id) AS players,
       CAST(sum(gain) AS BIGINT) AS minutes
FROM gains JOIN extract_games USING (item_id) WHERE gain > 0 GROUP BY 1, 2, 3
