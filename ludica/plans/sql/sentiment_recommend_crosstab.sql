SELECT recommend, sentiment, n,
       CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY recommend) AS share
FROM (SELECT recommend, sentiment, count(*) AS n FROM label_review_sentiment GROUP BY recommend, sentiment)
