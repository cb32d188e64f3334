-- Reference definitions of the game tables over the three dumps, for DuckDB.
-- Each query's reference SQL is a SELECT over these named tables.
catalog_lines AS (
  SELECT line_no, id, app_name, release_date, genres,
         CASE WHEN regexp_full_match(id, '[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS item_id
  FROM game_catalog
  WHERE NOT (id IS NULL AND app_name IS NULL AND release_date IS NULL AND genres IS NULL)
),
first_listings AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY line_no) AS rn
    FROM catalog_lines WHERE item_id IS NOT NULL) WHERE rn = 1
),
extract_games AS (
  SELECT item_id, app_name AS item_name,
         CAST(COALESCE(TRY_CAST(regexp_extract(release_date, '(\d*)-\d*-\d*', 1) AS INTEGER), 0) AS INTEGER)
           AS year_release
  FROM first_listings
),
extract_game_genres AS (
  SELECT DISTINCT item_id, g AS genre
  FROM (SELECT item_id, unnest(genres) AS g FROM first_listings) WHERE g IS NOT NULL
),
extract_playtime AS (
  SELECT DISTINCT user_id, item_id, playtime FROM (
    SELECT user_id,
           CASE WHEN regexp_full_match(e.item_id, '[0-9]+') THEN TRY_CAST(e.item_id AS BIGINT) END AS item_id,
           e.playtime_forever AS playtime
    FROM (SELECT user_id, unnest(items) AS e FROM user_libraries)) WHERE item_id IS NOT NULL
),
extract_reviews AS (
  SELECT user_id,
         CASE WHEN regexp_full_match(r.item_id, '[0-9]+') THEN TRY_CAST(r.item_id AS BIGINT) END AS item_id,
         r.recommend AS recommend, r.review AS review,
         CAST(COALESCE(TRY_CAST(regexp_extract(r.posted, '\w* \d*, (\d*)', 1) AS INTEGER), 2016) AS INTEGER)
           AS year_review
  FROM (SELECT user_id, unnest(reviews) AS r FROM user_reviews)
),
letter_counts AS (
  SELECT *, length(t) - length(replace(t, 'a', '')) AS n_a,
            length(t) - length(replace(t, 'i', '')) AS n_i,
            length(t) - length(replace(t, 'o', '')) AS n_o
  FROM (SELECT *, substring(review, 1, 140) AS t FROM extract_reviews)
),
label_review_sentiment AS (
  SELECT user_id, item_id, recommend, year_review,
         CAST(CASE WHEN t IS NULL OR t = '' OR t = 'BOOM' THEN 1
                   WHEN n_a >= n_i AND n_a >= n_o THEN 0
                   WHEN n_i >= n_o THEN 1 ELSE 2 END AS INTEGER) AS sentiment
  FROM letter_counts
),
clean_playtime AS (
  SELECT * FROM extract_playtime
  WHERE (playtime >= 60 OR playtime IS NULL) AND item_id IN (SELECT item_id FROM extract_games)
),
clean_reviews AS (
  SELECT * FROM label_review_sentiment WHERE item_id IN (SELECT item_id FROM extract_games)
),
review_sentiment_ratio AS (
  SELECT item_id, CAST(count(*) FILTER (WHERE sentiment = 2) AS DOUBLE)
                  / count(*) AS overall_review_sentiment
  FROM clean_reviews WHERE sentiment IN (0, 2) GROUP BY item_id
),
log_mean_playtime AS (
  SELECT item_id, log10(avg(COALESCE(LEAST(playtime, 12000), 12000))) AS a
  FROM clean_playtime GROUP BY item_id
),
normalized_playtime AS (
  SELECT item_id, a / (SELECT max(a) FROM log_mean_playtime) AS norm_average_playtime
  FROM log_mean_playtime
),
build_games_aux AS (
  SELECT r.item_id, r.overall_review_sentiment, n.norm_average_playtime
  FROM review_sentiment_ratio r JOIN normalized_playtime n USING (item_id)
),
item_features AS (
  SELECT g.item_id, g.genres,
         COALESCE(a.overall_review_sentiment, 0.0) AS sentiment,
         COALESCE(a.norm_average_playtime, 0.0) AS playtime
  FROM (SELECT item_id, list_sort(list(DISTINCT genre)) AS genres
        FROM extract_game_genres GROUP BY item_id) g
  LEFT JOIN build_games_aux a USING (item_id)
),
latest_library_snapshot AS (
  SELECT DISTINCT user_id, item_id, playtime_forever, playtime_2weeks,
         timezone('UTC', crawled_at) AS crawled_at FROM (
    SELECT l.user_id, l.crawled_at,
           CASE WHEN regexp_full_match(e.item_id, '[0-9]+') THEN TRY_CAST(e.item_id AS BIGINT) END AS item_id,
           e.playtime_forever AS playtime_forever, e.playtime_2weeks AS playtime_2weeks
    FROM (SELECT user_id, crawled_at, unnest(items) AS e FROM user_libraries
          WHERE (user_id, crawled_at) IN (SELECT user_id, max(crawled_at) FROM user_libraries GROUP BY user_id)) l)
  WHERE item_id IS NOT NULL
)
