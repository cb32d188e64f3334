WITH known AS (SELECT item_id, user_id, lower(review) AS review FROM extract_reviews WHERE item_id IN (SELECT item_id FROM extract_games)),
authors AS (SELECT item_id, count(DISTINCT user_id) AS n FROM known GROUP BY item_id),
used AS (SELECT item_id, word, count(DISTINCT user_id) AS reviewers
         FROM (SELECT item_id, user_id, unnest(regexp_extract_all(review, '\p{L}+')) AS word FROM known) GROUP BY 1, 2),
everywhere AS (SELECT word, sum(reviewers) AS m FROM used GROUP BY word),
scored AS (
  SELECT u.item_id, word, reviewers,
         reviewers * ln((CAST(reviewers AS DOUBLE) / n) / (CAST(m AS DOUBLE) / (SELECT sum(n) FROM authors))) AS score
  FROM used u JOIN everywhere USING (word) JOIN authors a ON a.item_id = u.item_id
)
SELECT item_id, CAST(rn AS INTEGER) AS rank, word, reviewers, score FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY round(score, 9) DESC, word) AS rn
  FROM scored WHERE round(score, 9) > 0) WHERE rn <= 10
