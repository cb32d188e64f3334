WITH counted AS (
  SELECT item_id, count(*) FILTER (WHERE sentiment = 2) AS p, count(*) FILTER (WHERE sentiment = 0) AS n, early
  FROM (SELECT r.item_id AS id_text, CASE WHEN regexp_full_match(r.item_id, '[0-9]+') THEN TRY_CAST(r.item_id AS BIGINT) END AS item_id,
               early, CASE WHEN t IS NULL OR t IN ('', 'BOOM') THEN 1 WHEN a >= i AND a >= o THEN 0 WHEN i >= o THEN 1 ELSE 2 END AS sentiment
        FROM (SELECT r, early, t, length(t) - length(replace(t, 'a', '')) AS a, length(t) - length(replace(t, 'i', '')) AS i,
                     length(t) - length(replace(t, 'o', '')) AS o
              FROM (SELECT r, early, substring(r.review, 1, 140) AS t
                    FROM (SELECT unnest(reviews) AS r, timezone('UTC', crawled_at) < TIMESTAMP '2016-12-01' AS early FROM user_reviews))))
  WHERE item_id IN (SELECT item_id FROM extract_games) GROUP BY item_id, early
),
plays AS (
  SELECT user_id, item_id, playtime, bool_or(early) AS early FROM (
    SELECT user_id, e.playtime_forever AS playtime, early,
           CASE WHEN regexp_full_match(e.item_id, '[0-9]+') THEN TRY_CAST(e.item_id AS BIGINT) END AS item_id
    FROM (SELECT user_id, unnest(items) AS e, timezone('UTC', crawled_at) < TIMESTAMP '2016-12-01' AS early FROM user_libraries))
  WHERE (playtime >= 60 OR playtime IS NULL) AND item_id IN (SELECT item_id FROM extract_games) GROUP BY 1, 2, 3
),
logs AS (
  SELECT item_id, log10(avg(COALESCE(LEAST(playtime, 12000), 12000))) AS after,
         log10(avg(COALESCE(LEAST(playtime, 12000), 12000)) FILTER (WHERE early)) AS before
  FROM plays GROUP BY item_id
),
shares AS (
  SELECT item_id, CAST(sum(p) AS DOUBLE) / NULLIF(sum(p + n), 0) AS after,
         CAST(sum(p) FILTER (WHERE early) AS DOUBLE) / NULLIF(sum(p + n) FILTER (WHERE early), 0) AS before
  FROM counted GROUP BY item_id
)
SELECT item_id, CASE WHEN l.before IS NOT NULL THEN s.before END AS sentiment_before, s.after AS sentiment_after,
       CASE WHEN s.before IS NOT NULL THEN l.before / (SELECT max(before) FROM logs) END AS playtime_before,
       l.after / (SELECT max(after) FROM logs) AS playtime_after
FROM shares s JOIN logs l USING (item_id) WHERE s.after IS NOT NULL
