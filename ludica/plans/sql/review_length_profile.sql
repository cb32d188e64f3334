SELECT sentiment, length_class, COALESCE(reviews, 0) AS reviews,
       CAST(reviews AS DOUBLE) / sum(reviews) OVER (PARTITION BY sentiment) AS share,
       COALESCE(chars, 0) AS chars, COALESCE(chars_scored, 0) AS chars_scored
FROM (SELECT s.sentiment, c.length_class, COALESCE(n, 0) AS reviews, chars, chars_scored
      FROM (VALUES (0), (1), (2)) s(sentiment) CROSS JOIN (VALUES ('empty'), ('short'), ('long')) c(length_class)
      LEFT JOIN (
        SELECT CAST(CASE WHEN t IS NULL OR t = '' OR t = 'BOOM' THEN 1 WHEN n_a >= n_i AND n_a >= n_o THEN 0
                         WHEN n_i >= n_o THEN 1 ELSE 2 END AS INTEGER) AS sentiment,
               CASE WHEN COALESCE(length(review), 0) = 0 THEN 'empty' WHEN length(review) <= 140 THEN 'short'
                    ELSE 'long' END AS length_class,
               count(*) AS n, CAST(COALESCE(sum(length(review)), 0) AS BIGINT) AS chars,
               CAST(COALESCE(sum(length(t)), 0) AS BIGINT) AS chars_scored
        FROM letter_counts GROUP BY 1, 2) USING (sentiment, length_class))
