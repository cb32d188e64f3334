SELECT year_review, count(*) FILTER (WHERE sentiment = 2) AS positive,
       count(*) FILTER (WHERE sentiment = 1) AS neutral,
       count(*) FILTER (WHERE sentiment = 0) AS negative FROM clean_reviews GROUP BY year_review
